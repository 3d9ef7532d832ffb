"""Build a prefix trie over conversations to find shared prefixes and the tokens saved by sharing them.

Conversations are sorted by their turns and split into shards of bounded size. This keeps each node's
conversations contiguous and avoids skew: a common prefix or a heavily duplicated conversation simply spans
more shards. Only nodes on a shard's first and last path can appear in other shards, so only those are merged.
"""

import hashlib
import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.llm import arrays
from shelfrank.llm.double_array import ROOT, DoubleArray
from shelfrank.llm.frames import arrow_schema, map_chunks, materialize

# A node is identified by its minimum conversation ID and its depth.
NODE_KEY = ["conv_id", "depth"]

_TOTAL_COLUMNS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_DIGEST_BYTES = 16
_DIGEST_ROWS = 10_000
_SHARD_SCHEMA = (
    "shard long, slot long, parent_slot long, prefix binary, conv_id long, depth long, parent_conv_id long, "
    "n_tokens long, n_convs long, n_children long, n_leaves long, saved_tokens long, members array<long>"
)


@dataclass(frozen=True)
class PrefixTrie:
    """A conversation prefix trie, stored as two DataFrames.

    ``nodes`` has one row per distinct prefix of ``depth`` turns, with the root at depth 0. ``n_convs``
    counts the conversations with that prefix, and ``conv_id`` is their minimum ID, which can be used to
    look up the node's texts. ``parent_conv_id`` identifies the parent, ``n_children`` counts the children,
    and ``n_tokens`` is the size of the last turn. ``n_leaves`` and ``saved_tokens`` (the tokens saved by
    storing each turn once) are totals over the node and its descendants.

    ``ends`` lists the ``members`` that end at each node, in sorted chunks of bounded length.
    """

    nodes: DataFrame
    ends: DataFrame

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, the hash of the sorted, comma-joined IDs that end at each.

        The hash must be updated in order, so a node's chunks stream through a single task one at a time.
        """
        ddl = "conv_id long, depth long, ends_sha256 string"
        schema = arrow_schema(ddl)

        def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            chunks = (
                chunk for batch in batches for chunk in zip(*batch.to_pydict().values())
            )
            for node_key, node_chunks in itertools.groupby(
                chunks, lambda chunk: chunk[:2]
            ):
                hasher = hashlib.sha256()
                for i, chunk in enumerate(node_chunks):
                    hasher.update(f"{',' if i else ''}{chunk[2]}".encode())
                yield *node_key, hasher.hexdigest()

        def hash_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            digests = iter_digests(batches)
            while rows := list(itertools.islice(digests, _DIGEST_ROWS)):
                yield pa.record_batch(list(map(list, zip(*rows))), schema=schema)

        sorted_ends = self.ends.repartition(*NODE_KEY).sortWithinPartitions(
            *NODE_KEY, F.get("members", 0)
        )
        hashed = sorted_ends.selectExpr(
            *NODE_KEY, "array_join(members::array<string>, ',')"
        ).mapInArrow(hash_partition, ddl)
        return self.nodes.join(hashed, NODE_KEY, "left").fillna(
            {"ends_sha256": hashlib.sha256().hexdigest()}
        )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: Column | None = None,
    shard_turns: int = 1 << 15,
) -> PrefixTrie:
    """Build a trie from ``conv_id, turn, role, text`` rows, comparing turns by role and text.

    ``conversations`` optionally supplies the ``conv_id`` of conversations with no turns. ``tokens`` gives
    the size of a row's text and defaults to its length in code points. ``shard_turns`` is the approximate
    number of turns per shard and does not affect the result.

    Texts of any length are compared in full by a 128-bit digest and are never shuffled: a task needs 24
    bytes per turn of its longest conversation. A null role or text is treated as empty, and rows with a
    null ``conv_id`` are dropped. Null turn numbers sort first, and ties are broken by role and digest.
    Duplicate rows count as separate turns. Other columns are ignored. With no conversations, the trie has
    no nodes, not even a root.
    """
    paths = materialize(
        _build_paths(
            turns, conversations, F.length("text") if tokens is None else tokens
        )
    )
    sorted_paths = paths.orderBy("path", "conv_id").withColumn(
        "serial", F.monotonically_increasing_id()
    )
    shards = map_chunks(
        sorted_paths,
        "path",
        _build_shard_nodes,
        _SHARD_SCHEMA,
        shard_turns * _DIGEST_BYTES,
    )
    return _merge_shards(materialize(shards))


def _build_paths(
    turns: DataFrame, conversations: DataFrame | None, tokens: Column
) -> DataFrame:
    """Return each conversation's ``path`` (concatenated root and turn digests) and the matching ``sizes``."""
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    serialized = F.concat_ws(":", F.octet_length(role).cast("string"), role, text)
    digest = F.substring(F.sha2(serialized, 256), 1, 2 * _DIGEST_BYTES).alias("digest")
    size = F.coalesce(tokens, F.lit(0)).cast("long").alias("size")
    steps = turns.select(
        "conv_id", F.struct("turn", role.alias("role"), digest, size).alias("step")
    )
    if conversations is not None:
        steps = steps.unionByName(
            conversations.select("conv_id"), allowMissingColumns=True
        )
    grouped = steps.dropna(subset="conv_id").groupBy(
        F.col("conv_id").cast("long").alias("conv_id")
    )
    return grouped.agg(F.sort_array(F.collect_list("step")).alias("steps")).selectExpr(
        "conv_id",
        f"unhex(repeat('00', {_DIGEST_BYTES}) || array_join(steps.digest, '')) AS path",
        "array_prepend(steps.size, 0L) AS sizes",
    )


def _build_shard_nodes(rows: pa.RecordBatch) -> list:
    """Build one shard's local trie nodes, with a ``prefix`` digest on those that may span shards."""
    data, byte_bounds = arrays.flatten_bytes(rows["path"])
    root_offsets = byte_bounds[:-1] // _DIGEST_BYTES
    conv_ids = rows["conv_id"].to_numpy()
    digests = np.delete(data.view(f"V{_DIGEST_BYTES}"), root_offsets)
    sizes = np.delete(rows["sizes"].flatten().to_numpy(), root_offsets)
    bounds = byte_bounds // _DIGEST_BYTES - np.arange(len(byte_bounds))
    codes = np.unique(digests, return_inverse=True)[1]
    trie = DoubleArray.pack(codes, bounds)

    n_slots = len(trie.check)
    turn_nodes = np.zeros(len(codes), np.int64)
    levels = []
    depths = np.zeros(n_slots, np.int64)
    n_tokens = np.zeros(n_slots, np.int64)
    for depth, (positions, nodes) in enumerate(trie.walk(codes, bounds), 1):
        turn_nodes[positions], depths[nodes], n_tokens[nodes] = (
            nodes,
            depth,
            sizes[positions],
        )
        levels.append(np.unique(nodes))
    path_nodes = np.insert(turn_nodes, bounds[:-1], ROOT)
    n_convs = np.bincount(path_nodes, minlength=n_slots)
    min_ids = np.full(n_slots, conv_ids.max())
    np.minimum.at(min_ids, path_nodes, conv_ids.repeat(np.diff(bounds) + 1))
    slots = np.flatnonzero(n_convs)
    n_children = np.bincount(trie.check[slots[1:]], minlength=n_slots)
    n_leaves = (n_children == 0).astype(np.int64)
    saved_tokens = (n_convs - 1) * n_tokens
    for nodes in reversed(levels):
        for total in (n_leaves, saved_tokens):
            np.add.at(total, trie.check[nodes], total[nodes])

    prefixes = np.full(n_slots, None)
    prefixes[ROOT] = b""
    for boundary_path in (slice(*bounds[:2]), slice(*bounds[-2:])):
        for node, digest in zip(
            turn_nodes[boundary_path].tolist(), digests[boundary_path].tolist()
        ):
            prefixes[node] = hashlib.sha256(
                prefixes[trie.check[node]] + digest
            ).digest()
    end_nodes = path_nodes[byte_bounds[1:] // _DIGEST_BYTES - 1]
    member_bounds = arrays.sizes_to_bounds(
        np.bincount(end_nodes, minlength=n_slots)[slots]
    )
    end_members = pa.ListArray.from_arrays(
        member_bounds, conv_ids[np.argsort(end_nodes, kind="stable")]
    )
    parent_slots = trie.check[slots]
    shard_ids = np.full(len(slots), rows["serial"][0].as_py())
    key_columns = [
        min_ids[slots],
        depths[slots],
        pa.array(min_ids[parent_slots], mask=slots == ROOT),
    ]
    totals = [
        values[slots]
        for values in (n_tokens, n_convs, n_children, n_leaves, saved_tokens)
    ]
    return [
        shard_ids,
        slots,
        parent_slots,
        prefixes[slots],
        *key_columns,
        *totals,
        end_members,
    ]


def _merge_shards(shards: DataFrame) -> PrefixTrie:
    """Aggregate boundary nodes across shards and propagate their global IDs to children and member chunks."""
    boundary_nodes = shards.filter("prefix IS NOT NULL").drop("members")
    shard_ranges = boundary_nodes.groupBy("prefix").agg(
        F.min("shard").alias("first"),
        F.max("shard").alias("last"),
        F.min("conv_id").alias("conv_id"),
    )
    boundary_nodes = materialize(
        _correct_double_counts(
            boundary_nodes.drop("conv_id").join(shard_ranges, "prefix")
        )
    )

    def remap_ids(rows: DataFrame, slot_col: str, id_col: str) -> DataFrame:
        global_ids = boundary_nodes.selectExpr(
            "shard", f"slot AS {slot_col}", "conv_id AS true_name"
        )
        return rows.join(global_ids, ["shard", slot_col], "left").withColumn(
            id_col, F.coalesce("true_name", id_col)
        )

    node_cols = [*NODE_KEY, "parent_conv_id", "n_tokens"]
    boundary_groups = remap_ids(
        boundary_nodes, "parent_slot", "parent_conv_id"
    ).groupBy(*node_cols)
    local_nodes = remap_ids(
        shards.filter("prefix IS NULL"), "parent_slot", "parent_conv_id"
    ).select(*node_cols, *_TOTAL_COLUMNS)
    nodes = local_nodes.unionByName(
        boundary_groups.agg(*(F.sum(name).alias(name) for name in _TOTAL_COLUMNS))
    )
    ends = remap_ids(shards.filter("size(members) > 0"), "slot", "conv_id")
    return PrefixTrie(nodes, ends.select(*NODE_KEY, "members"))


def _correct_double_counts(boundary_nodes: DataFrame) -> DataFrame:
    """Adjust the per-shard totals of boundary nodes so they can be summed.

    A node that also appears in an earlier shard is not counted as a child again, and its turn's tokens are
    saved one more time. A leaf that also appears in a later shard is not counted here, as it may have
    children there.
    """
    shard_window = Window.partitionBy("shard")
    in_earlier = F.col("shard") > F.col("first")
    in_later = F.col("shard") < F.col("last")
    has_repeated_child = in_earlier & (
        F.col("depth") < F.max(F.when(in_earlier, F.col("depth"))).over(shard_window)
    )
    repeated_tokens = F.sum(F.when(in_earlier, F.col("n_tokens"))).over(
        shard_window.orderBy(F.desc("depth"))
    )
    has_deferred_leaf = in_later & F.max(in_later & (F.col("n_children") == 0)).over(
        shard_window
    )
    return boundary_nodes.withColumns(
        {
            "n_children": F.col("n_children") - has_repeated_child.cast("long"),
            "n_leaves": F.col("n_leaves") - has_deferred_leaf.cast("long"),
            "saved_tokens": F.col("saved_tokens")
            + F.when(in_earlier, repeated_tokens).otherwise(0),
        }
    )
