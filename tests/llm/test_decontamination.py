import itertools
import re

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from shelfrank.llm import decontamination, queries
from shelfrank.llm.decontamination import (
    SpacedSeeds,
    flag_contamination,
    find_unchecked_items,
)
from tests.llm.corpus import (
    SAMPLE_DIR,
    create_df,
    generate_text,
    read_sample_texts,
    replace_words,
)

ITEMS_SCHEMA = "item_id long, text string"
CONTAMINATION_COLUMNS = ["n_items", "longest_overlap", "item_id"]


def windows(text):
    word_hashes = [hash(word) for word in re.findall(r"[^\W_]+", text.lower())]
    return (
        sliding_window_view(word_hashes, 13)
        if len(word_hashes) >= 13
        else np.empty((0, 13))
    )


def test_sample_contamination_matches_brute_force(spark):
    benchmark_windows = np.vstack(
        [windows(text) for text in read_sample_texts("benchmark").values()]
    )
    expected = set()
    for doc_id, text in read_sample_texts().items():
        doc_windows = windows(text)
        if (
            sum(
                (doc_windows[:, None, pos] == benchmark_windows[:, pos]).view(np.int8)
                for pos in range(13)
            )
            >= 11
        ).any():
            expected.add(doc_id)
    flagged_df = queries.benchmark_contamination(spark, SAMPLE_DIR).filter(
        "contaminated"
    )
    assert expected and {row.doc_id for row in flagged_df.collect()} == expected


@pytest.mark.parametrize("filter_bits", [22, 1])
def test_flags_overlaps_with_at_most_two_substitutions(spark, monkeypatch, filter_bits):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", filter_bits)
    item = generate_text(13, "item")
    substitutions = [
        positions
        for count in range(4)
        for positions in itertools.combinations(range(13), count)
    ]
    docs = [
        (
            n,
            f"{generate_text(n % 3, n)} {replace_words(item, positions)} {generate_text(n % 2, -n)}",
        )
        for n, positions in enumerate(substitutions)
    ]
    flagged_df = flag_contamination(
        create_df(spark, docs),
        create_df(spark, [(1, item), (2, generate_text(90, 2))], ITEMS_SCHEMA),
    )
    assert dict(flagged_df.select("doc_id", "contaminated").collect()) == {
        n: len(positions) < 3 for n, positions in enumerate(substitutions)
    }


def test_reports_longest_overlap_ignoring_case_and_punctuation(spark):
    short_text = generate_text(15, "short") + " école"
    long_text = generate_text(40, "long")
    items = [
        (5, long_text),
        (4, long_text),
        (3, short_text),
        (3, short_text),
        (6, None),
        (7, "too short"),
        (None, generate_text(20, 0)),
    ]
    docs = [
        (1, f"{short_text} and {long_text}"),
        (2, "“" + short_text.upper().replace(" ", "”, — ")),
        (3, "too short"),
    ]
    docs += [
        (4, generate_text(20, 0)),
        (5, " ".join(long_text.split()[:8])),
        (6, " ".join(long_text.split()[8:16])),
    ]
    flagged_df = flag_contamination(
        create_df(spark, docs), create_df(spark, items, ITEMS_SCHEMA)
    ).orderBy("doc_id")
    actual = flagged_df.select("n_items", "longest_overlap", "item_id").collect()
    assert actual == [
        (3, 40, 4),
        (1, 16, 3),
        (0, 0, None),
        (1, 20, None),
        (0, 0, None),
        (0, 0, None),
    ]


def test_empty_benchmark_flags_no_documents(spark):
    flagged_df = flag_contamination(
        create_df(spark, [(1, generate_text(30, 1))]),
        create_df(spark, [], ITEMS_SCHEMA),
    )
    assert not flagged_df.first().contaminated


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        SpacedSeeds(masks=("1111111",))


def test_allowed_substitutions_scale_with_short_item_length(spark):
    items = {size: generate_text(size, f"item {size}") for size in range(1, 13)}
    cases = [
        (size, positions)
        for size in items
        for count in range(3)
        for positions in itertools.combinations(range(size), count)
    ]
    docs = [
        (
            doc_id,
            f"{generate_text(doc_id % 3, doc_id)} {replace_words(items[size], positions).upper()}? {generate_text(doc_id % 2, 0)}",
        )
        for doc_id, (size, positions) in enumerate(cases)
    ]
    benchmark_df = create_df(spark, items.items(), ITEMS_SCHEMA)
    with pytest.warns(UserWarning, match="under 3 words left unchecked: 2"):
        flagged_df = flag_contamination(create_df(spark, docs), benchmark_df)
    expected = [
        (n, 1, size, size)
        for n, (size, positions) in enumerate(cases)
        if size >= (3, 7, 13)[len(positions)]
    ]
    assert (
        sorted(
            flagged_df.filter("contaminated")
            .select("doc_id", *CONTAMINATION_COLUMNS)
            .collect()
        )
        == expected
    )
    assert sorted(find_unchecked_items(benchmark_df).collect()) == [(1, 1), (2, 2)]


def brute_force_contamination(text, windows_by_item):
    doc_windows, overlaps = windows(text), []
    for item_id, item_windows in windows_by_item.items():
        starts = np.flatnonzero(
            ((doc_windows[:, None] == item_windows).sum(2) >= 11).any(1)
        )
        coverage_mask = "".join(
            " x"[any(0 <= pos - start < 13 for start in starts)]
            for pos in range(len(doc_windows) + 12)
        )
        overlaps += (
            [(-max(map(len, coverage_mask.split())), item_id)] if len(starts) else []
        )
    return (
        (len(overlaps), -min(overlaps)[0], min(overlaps)[1])
        if overlaps
        else (0, 0, None)
    )


def test_intermediate_rows_scale_linearly_with_shared_prompt(spark, monkeypatch):
    materialized_dfs = []
    original_materialize = decontamination.materialize
    monkeypatch.setattr(
        decontamination,
        "materialize",
        lambda df: materialized_dfs.append(original_materialize(df))
        or materialized_dfs[-1],
    )
    prompt = generate_text(16, "prompt")
    footer = generate_text(20, "footer")
    row_counts = []
    for num_items in (30, 60):
        items = {
            n: f"{prompt} {generate_text(15, f'item {n}')} {footer * (n % 2)}"
            for n in range(num_items)
        }
        texts = [
            f"{generate_text(3, n)} {prompt} {generate_text(5, -n)}"
            for n in range(5 * num_items)
        ]
        texts += [
            items[7],
            replace_words(items[8], [3, 20]),
            f"{generate_text(15, 'item 9')} and {prompt}",
            footer,
        ]
        texts += [
            f"{generate_text(15, 'item 4')} {generate_text(9, 0)} {footer}",
            generate_text(40, "clean"),
        ]
        flagged_df = flag_contamination(
            create_df(spark, enumerate(texts)),
            create_df(spark, items.items(), ITEMS_SCHEMA),
        )
        windows_by_item = {item_id: windows(text) for item_id, text in items.items()}
        expected = [brute_force_contamination(text, windows_by_item) for text in texts]
        assert (
            flagged_df.orderBy("doc_id").select(*CONTAMINATION_COLUMNS).collect()
            == expected
        )
        row_counts.append(
            sum(materialized_dfs.pop().count() for _ in range(len(materialized_dfs)))
        )
    assert row_counts[1] < 2.1 * row_counts[0]
