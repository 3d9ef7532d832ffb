"""Compare the prefix trie with a brute-force dictionary of all prefixes. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfrank.llm import arrays
from shelfrank.llm.double_array import FREE, ROOT, DoubleArray
from shelfrank.llm.prefix_trie import build_prefix_trie
from shelfrank.llm.queries import conversation_prefixes
from tests.helpers import assert_same_rows
from tests.llm.corpus import SAMPLE_DIR, create_df, run_sql, read_sample_table

DDL = "conv_id long, turn long, role string, text string"


def brute_force_trie_nodes(conversations):
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    for prefix in filter(None, ids_by_prefix):
        children[prefix[:-1]].add(prefix)

    def last_turn_length(prefix):
        return len(prefix[-1][1]) if prefix else 0

    for prefix, ids in ids_by_prefix.items():
        subtree = [node for node in ids_by_prefix if node[: len(prefix)] == prefix]
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in ids
            if len(conversations[conv_id]) == len(prefix)
        )
        yield (
            ids[0],
            len(prefix),
            ids_by_prefix[prefix[:-1]][0] if prefix else None,
            last_turn_length(prefix),
            len(ids),
            len(children[prefix]),
            sum(not children[node] for node in subtree),
            sum(
                (len(ids_by_prefix[node]) - 1) * last_turn_length(node)
                for node in subtree
            ),
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )


def build_trie_from_conversations(spark, conversations, **options):
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    return build_prefix_trie(
        create_df(spark, rows, DDL),
        create_df(spark, zip(conversations), "conv_id long"),
        **options,
    )


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 6), max_size=5), min_size=1, max_size=40))
def test_double_array_contains_exactly_the_input_prefixes(sequences):
    sequences.sort()
    codes = np.array([code for sequence in sequences for code in sequence], np.int64)
    trie = DoubleArray.pack(
        codes, arrays.sizes_to_bounds([len(sequence) for sequence in sequences])
    )
    prefixes, queue = set(), [((), ROOT)]
    for prefix, node in queue:
        prefixes.add(prefix)
        transitions = enumerate(trie.step(np.full(8, node), np.arange(8)))
        queue += [
            ((*prefix, code), child) for code, child in transitions if child != FREE
        ]
    assert prefixes == {
        tuple(sequence[:depth]) for sequence in sequences for depth in range(6)
    }
    assert len(trie.check) <= 3 * len(prefixes) + 7


@pytest.mark.parametrize("shard_turns", [1, 7, 40, 100_000])
def test_nodes_are_independent_of_shard_size(spark, shard_turns):
    rng = random.Random(shard_turns)
    turns = [("user", "hi"), ("user", "héé 😀"), ("assistant", "hi"), ("userh", "i")]
    conversations = {
        n * 7 - 500: rng.choices(turns, [9, 2, 2, 1], k=rng.randint(0, 6))
        for n in range(250)
    }
    actual = build_trie_from_conversations(
        spark, conversations, shard_turns=shard_turns
    ).with_end_digests()
    assert_same_rows(actual, brute_force_trie_nodes(conversations))


def test_duplicates_and_shared_prefix_are_distributed_across_shards(spark):
    system_turn = ("system", "be kind")
    conversations = {
        n: [system_turn, ("user", "same" if n % 3 == 0 else f"own {n}")]
        for n in range(900)
    }
    trie = build_trie_from_conversations(spark, conversations, shard_turns=60)
    assert trie.ends.agg(F.max(F.size("members"))).first()[0] <= 20
    assert_same_rows(trie.with_end_digests(), brute_force_trie_nodes(conversations))


def test_edge_case_rows_produce_expected_nodes(spark):
    long_text = "x" * 2_000_000
    rows = [
        *[(1, 5, "user", long_text), (1, None, None, None), (1, 5, "user", long_text)],
        *[(2, 0, "", ""), (2, 1, "user", long_text + "y")],
        *[(3, 0, "user", "b"), (3, 0, "assistant", "a"), (None, 0, "user", "nobody's")],
    ]
    turns = create_df(spark, rows, DDL).withColumns(
        dict.fromkeys(["depth", "path", "step", "a.b"], F.lit("mine"))
    )
    conversations = {
        1: [("", ""), ("user", long_text), ("user", long_text)],
        2: [("", ""), ("user", long_text + "y")],
        3: [("assistant", "a"), ("user", "b")],
    }
    assert_same_rows(
        build_prefix_trie(turns).with_end_digests(),
        brute_force_trie_nodes(conversations),
    )
    assert build_prefix_trie(turns.limit(0)).with_end_digests().isEmpty()


def test_empty_conversations_end_at_root(spark):
    assert_same_rows(
        build_trie_from_conversations(spark, {4: [], 11: []}).with_end_digests(),
        brute_force_trie_nodes({4: [], 11: []}),
    )


def test_saved_tokens_uses_custom_token_count(spark):
    conversations = {
        n: [("user", "three words here"), ("assistant", f"no {n}")] for n in range(3)
    }
    trie = build_trie_from_conversations(
        spark, conversations, tokens=F.size(F.split("text", " "))
    )
    assert trie.nodes.filter("depth = 0").first().saved_tokens == 6


def test_sample_report_matches_brute_force_and_reference_sql(spark):
    conversations = defaultdict(list)
    for row in read_sample_table("conversations").sort_by("turn").to_pylist():
        conversations[row["conv_id"]].append((row["role"], row["text"]))
    actual = conversation_prefixes(spark, SAMPLE_DIR).toArrow()
    assert_same_rows(actual, brute_force_trie_nodes(conversations))
    assert_same_rows(
        actual,
        run_sql(
            "conversation_prefixes", conversations=read_sample_table("conversations")
        ),
    )
