-- For conversations whose turn numbers do not repeat.
WITH turns AS (
    SELECT conv_id, turn, coalesce(length(text), 0) AS n_tokens,
           md5(md5(coalesce(role, '')) || coalesce(text, '')) AS step
    FROM conversations WHERE conv_id IS NOT NULL
),
visits AS (
    SELECT conv_id, n_tokens, string_agg(step, '') OVER own AS path, lead(step) OVER own IS NULL AS is_end
    FROM turns WINDOW own AS (PARTITION BY conv_id ORDER BY turn NULLS FIRST)
    UNION ALL
    SELECT DISTINCT conv_id, 0, '', false FROM turns
),
nodes AS (
    SELECT path, length(path) // 32 AS depth, min(conv_id) AS conv_id, max(n_tokens) AS n_tokens,
           count(*) AS n_convs,
           sha256(coalesce(string_agg(conv_id, ',' ORDER BY conv_id) FILTER (is_end), '')) AS ends_sha256
    FROM visits GROUP BY path
),
linked AS (
    SELECT node.*, parent.conv_id AS parent_conv_id,
           (SELECT count(*) FROM nodes child WHERE child.depth > 0 AND left(child.path, -32) = node.path)
               AS n_children
    FROM nodes node LEFT JOIN nodes parent ON node.depth > 0 AND parent.path = left(node.path, -32)
),
subtrees AS (
    SELECT left(path, 32 * level) AS path, count(*) FILTER (n_children = 0) AS n_leaves,
           sum((n_convs - 1) * n_tokens)::BIGINT AS saved_tokens
    FROM (SELECT *, unnest(range(depth + 1)) AS level FROM linked) GROUP BY 1
)
SELECT conv_id, depth, parent_conv_id, n_tokens, n_convs, n_children, n_leaves, saved_tokens, ends_sha256
FROM linked JOIN subtrees USING (path)
