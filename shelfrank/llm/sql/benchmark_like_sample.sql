WITH words AS (
    SELECT doc_id, is_target, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS word
    FROM (SELECT doc_id, false AS is_target, text FROM documents UNION ALL SELECT NULL, true, text FROM benchmark)
),
-- CRC-32, bit by bit, the lowest bit of each byte first.
buckets AS (
    SELECT word, xor(4294967295, list_reduce(
        list_transform(range(length(bits)), lambda i: bits[i // 8 * 8 + 8 - i % 8]::BIGINT),
        lambda crc, digit: xor(crc >> 1, (xor(crc, digit) & 1) * 3988292384),
        4294967295)) % 10000 AS bucket
    FROM (SELECT DISTINCT word, bin(word) AS bits FROM words)
),
counts AS (
    SELECT bucket, count(*) FILTER (is_target) AS t, count(*) FILTER (NOT is_target) AS s
    FROM words JOIN buckets USING (word) GROUP BY bucket
),
gains AS (
    SELECT bucket,
           floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM counts
),
scores AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(floor(sum(gain) / count(gain)), 0)::BIGINT AS weight,
           (('0x' || left(sha256('2024:' || doc_id), 8))::BIGINT + 0.5::DOUBLE) / 4294967296 AS uniform
    FROM documents LEFT JOIN (words JOIN buckets USING (word) JOIN gains USING (bucket)) USING (doc_id)
    GROUP BY doc_id
),
noisy AS (
    SELECT doc_id, n_features, weight, weight + floor(-1000 * ln(-ln(uniform)))::BIGINT AS score FROM scores
),
drawn AS (
    SELECT doc_id, row_number() OVER (ORDER BY score DESC, doc_id) AS rank
    FROM noisy WHERE n_features >= 20 QUALIFY rank <= 10 * count(*) OVER () // 100
)
SELECT * FROM noisy LEFT JOIN drawn USING (doc_id)
