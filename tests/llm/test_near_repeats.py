import random
import re
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from shelfrank.llm import passage_join
from shelfrank.llm.compact_windows import compact_windows
from shelfrank.llm.near_repeats import remove_near_repeats
from tests.llm.corpus import create_df, generate_text, read_sample_texts, replace_words


def build_cartesian_tree(values, left, right, width):
    if right - left + 1 < width:
        return []
    root = min(range(left, right + 1), key=values.__getitem__)
    subtrees = build_cartesian_tree(
        values, left, root - 1, width
    ), build_cartesian_tree(values, root + 1, right, width)
    return [*subtrees[0], (left, root, right), *subtrees[1]]


@settings(deadline=None)
@given(st.lists(st.integers(0, 20), max_size=60), st.integers(1, 8))
def test_compact_windows_match_cartesian_tree_nodes_meeting_min_width(values, width):
    actual = compact_windows(np.array(values, np.uint32), width)
    assert list(zip(*actual)) == build_cartesian_tree(values, 0, len(values) - 1, width)


def brute_force_near_repeats(texts, passage_size=50, shingle_size=5):
    """Return the word positions in verbatim repeats of earlier passages, and in verbatim or near repeats."""
    verbatim = set()
    similar = set()
    seen = set()
    inverted_index = defaultdict(list)
    for doc_id in sorted(texts):
        tokens = texts[doc_id].encode().lower().split()
        shingle_hashes = [
            hash(tuple(tokens[start : start + shingle_size]))
            for start in range(len(tokens))
        ]
        for start in range(len(tokens) - passage_size + 1):
            passage_key = tuple(
                shingle_hashes[start : start + passage_size - shingle_size + 1]
            )
            positions = [(doc_id, start + offset) for offset in range(passage_size)]
            if passage_key in seen:
                verbatim.update(positions)
                continue
            seen.add(passage_key)
            shingles = set(passage_key)
            for (end, other_size), overlap in Counter(
                passage for shingle in shingles for passage in inverted_index[shingle]
            ).items():
                if end < positions[0] and 100 * overlap >= 80 * (
                    len(shingles) + other_size - overlap
                ):
                    similar.update(positions)
            for shingle in shingles:
                inverted_index[shingle].append((positions[-1], len(shingles)))
    return verbatim, similar | verbatim


def get_removed_word_positions(rows):
    return {
        (row.doc_id, pos)
        for row in rows
        for pos, word in enumerate(re.finditer(rb"\S+", row.text.encode()))
        if any(span.start <= word.start() < span.end for span in row.spans)
    }


def test_removes_all_verbatim_and_only_similar_passages_from_sample(spark):
    texts = read_sample_texts()
    verbatim, similar = brute_force_near_repeats(texts)
    removed = get_removed_word_positions(
        remove_near_repeats(create_df(spark, texts.items())).collect()
    )
    assert verbatim and verbatim <= removed <= similar
    assert len(removed) >= 0.95 * len(similar)


def test_removes_edited_passages_and_reports_source_ids(spark):
    texts = {}
    for n in range(30):
        passage = generate_text(140, f"passage {n}")
        texts[n] = f"{generate_text(30, n)} {passage}"
        edited = replace_words(passage, [45, 94])
        texts[100 + n] = (
            f"{generate_text(40, -1 - n)} {edited} {generate_text(40, str(n))}"
        )
        texts[200 + n] = replace_words(passage, range(0, 140, 12))
    rows = {
        row.doc_id: row
        for row in remove_near_repeats(create_df(spark, texts.items())).collect()
    }
    for n in range(30):
        assert rows[n].n_removed == rows[200 + n].n_removed == 0
        assert rows[100 + n].source_ids == [n]
        assert rows[100 + n].kept_text.startswith(generate_text(30, -1 - n))
    assert len(get_removed_word_positions(rows.values())) >= 0.9 * 30 * 140


def test_short_boilerplate_causes_no_false_positives_or_missed_repeats(spark):
    boilerplate = generate_text(40, "common line")
    texts = {
        n: f"{generate_text(5, n)} {boilerplate} {generate_text(5, -1 - n)}"
        for n in range(200)
    }
    texts |= {
        1000 + n: f"{texts[n].upper()} {generate_text(9, 'end')}"
        for n in range(100, 200)
    }
    texts[2000] = " ".join(
        [
            generate_text(60, "own"),
            generate_text(20, "between"),
            generate_text(60, "own"),
        ]
    )
    texts[2001] = "la " * 300
    texts |= {2002: "do " * 45 + "re " * 45, 2003: "do " * 20 + "re " * 30}
    verbatim, similar = brute_force_near_repeats(texts)
    removed = get_removed_word_positions(
        remove_near_repeats(create_df(spark, texts.items())).collect()
    )
    assert verbatim <= removed <= similar
    assert {doc_id for doc_id, _ in removed} == {*range(1100, 1200), 2000, 2001, 2003}


def test_finds_all_verbatim_repeats_when_every_signature_is_a_hot_key(spark):
    rng = random.Random(0)
    vocabulary = ["a", "bb", "ccc"]
    texts = {
        n: " ".join(rng.choices(vocabulary, [6, 3, 1], k=rng.randrange(60)))
        for n in range(300)
    }
    verbatim, similar = brute_force_near_repeats(texts, 16, 4)
    deduplicated_df = remove_near_repeats(
        create_df(spark, texts.items()), min_words=16, shingle_words=4
    )
    assert (
        verbatim
        and verbatim <= get_removed_word_positions(deduplicated_df.collect()) <= similar
    )


def test_finds_near_repeats_despite_shared_boilerplate(spark):
    texts = {}
    for group in range(20):
        boilerplate = generate_text(40, f"line {group}")
        for doc_id in range(30 * group, 30 * group + 30):
            texts[doc_id] = f"{boilerplate} {generate_text(10, doc_id)}"
            if doc_id % 30 >= 20:
                texts[1000 + doc_id] = replace_words(texts[doc_id], [45])
    _, similar = brute_force_near_repeats(texts)
    removed = get_removed_word_positions(
        remove_near_repeats(create_df(spark, texts.items())).collect()
    )
    assert len(similar) == 200 * 50 and removed <= similar
    assert len(removed) >= 0.95 * len(similar)


def test_finds_all_similar_passages_when_signatures_are_hot_keys(spark, monkeypatch):
    monkeypatch.setattr("shelfrank.llm.passage_join._BLOCK_RUNS", 16)
    rng = random.Random(1)
    vocabulary = ["a", "bb", "ccc"]
    texts = {
        n: " ".join(rng.choices(vocabulary, [6, 3, 1], k=rng.randrange(90)))
        for n in range(40)
    }
    # Add a later copy of each text so every passage shares a signature and recall is not probabilistic.
    texts |= {1000 + n: text for n, text in texts.items()}
    verbatim, similar = brute_force_near_repeats(texts, 16, 4)
    deduplicated_df = remove_near_repeats(
        create_df(spark, texts.items()), min_words=16, shingle_words=4
    )
    assert verbatim < get_removed_word_positions(deduplicated_df.collect()) == similar


def test_tile_bytes_scale_linearly_with_templated_document_count(spark, monkeypatch):
    tile_dfs = []
    original_tiles = passage_join._tiles
    tile_bytes = {}
    monkeypatch.setattr(passage_join, "_BLOCK_RUNS", 64)
    monkeypatch.setattr(
        passage_join,
        "_tiles",
        lambda *args: tile_dfs.append(original_tiles(*args)) or tile_dfs[-1],
    )
    rng = random.Random(3)
    template = generate_text(54, "template")
    texts = [
        replace_words(template, [pos for pos in range(0, 54, 6) if rng.random() < 0.5])
        for _ in range(1200)
    ]
    segments_df = create_df(spark, enumerate(texts)).selectExpr(
        "doc_id AS row_id",
        "0 AS version",
        "binary(text) AS data",
        "0 AS offset",
        "CAST(array() AS array<struct<start: int, end: int>>) AS spans",
    )
    for num_docs in (1200, 300):
        spans = passage_join.find_similar_passages(
            segments_df.filter(f"row_id < {num_docs}"), 50, 5, 80
        ).collect()
        tile_bytes[num_docs] = sum(
            tile_df.selectExpr("sum(length(data))").first()[0] for tile_df in tile_dfs
        )
        tile_dfs.clear()
    rows = [
        Row(doc_id=span.row_id, text=texts[span.row_id], spans=[span]) for span in spans
    ]
    verbatim, similar = brute_force_near_repeats(dict(enumerate(texts[:300])))
    assert verbatim < get_removed_word_positions(rows) == similar
    assert tile_bytes[1200] <= 5 * tile_bytes[300]
