"""Edge cases for every document operator: nulls, duplicates, long texts, column name conflicts and empty input."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from shelfrank.llm.decontamination import flag_contamination
from shelfrank.llm.exact_repeats import remove_exact_repeats
from shelfrank.llm.importance import fit_importance, resample
from shelfrank.llm.insult_svm import SvmSettings
from shelfrank.llm.language import fit_dictionaries, identify_language
from shelfrank.llm.masked_scoring import fit_masked_model, score_documents
from shelfrank.llm.mixing import cyclic_weights, plan_mix
from shelfrank.llm.near_duplicates import group_near_duplicates
from shelfrank.llm.near_repeats import remove_near_repeats
from shelfrank.llm.quality import apply_quality_rules
from shelfrank.llm.toxicity import fit_toxicity_model, score_toxicity
from shelfrank.sources.scratch import scratch_scope
from tests.llm.corpus import create_df, generate_text

DDL = "doc_id long, text string, lang string, source string"
SHARED = generate_text(80, "shared")
LONG = generate_text(200_000, "long")
ROWS = [
    (1, SHARED, "xx", "a"),
    (1, SHARED, "xx", "a"),
    (2, None, None, None),
    (3, "", "xx", "a"),
    (4, SHARED, None, None),
    (4, generate_text(70, "same id"), "yy", "b"),
    (5, f"{LONG} {SHARED}", "xx", "b"),
    (None, SHARED, "xx", "b"),
    (None, None, None, None),
]
LABELS = [(1, 0), (1, 0), (2, 0), (3, None), (4, 1), (4, 0), (5, 0), (None, 1), (99, 1)]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """
row_id version data start end spans size key weight rate copies score kept Kept_Text n_words n_tokens
component_id item_id word count source_ids offset digest rank position toxic predicted n_features
""".split()

EXPECTED_SPAN_REMOVALS = {
    (1, SHARED): {"n_removed": 0, "kept_text": SHARED},
    (2, None): {"n_bytes": 0, "n_spans": 0, "kept_bytes": b"", "kept_text": None},
    (3, ""): {"kept_text": ""},
    (4, SHARED): {"n_spans": 1, "kept_text": ""},
    (5, ROWS[6][1]): {"n_spans": 1},
    (None, SHARED): {"kept_text": SHARED},
}
CASES = {
    "quality": (
        apply_quality_rules,
        {
            (2, None): {"n_words": 0, "kept": False},
            (5, ROWS[6][1]): {"n_words": 200_080},
        },
    ),
    "mixing": (
        lambda docs: plan_mix(docs, cyclic_weights(docs, [1, 2])),
        {
            (2, None): {"size": 0, "source_size": 80},
            (1, SHARED): {"source_size": 160, "copies": 2},
        },
    ),
    "contamination": (
        lambda docs: flag_contamination(
            docs,
            create_df(docs.sparkSession, [(7, SHARED)], "item_id long, text string"),
        ),
        {
            (2, None): {"contaminated": False},
            (5, ROWS[6][1]): {"item_id": 7},
            (None, SHARED): {"n_items": 1},
        },
    ),
    "exact repeats": (remove_exact_repeats, EXPECTED_SPAN_REMOVALS),
    "near repeats": (remove_near_repeats, EXPECTED_SPAN_REMOVALS),
    "near duplicates": (
        group_near_duplicates,
        {
            (2, None): {"n_shingles": 0, "component_id": 2, "kept": True},
            (4, SHARED): {"n_shingles": 76, "component_id": 1, "kept": False},
            (4, ROWS[5][1]): {"n_shingles": 66, "component_id": 1},
            (None, SHARED): {"component_id": None, "kept": True},
        },
    ),
    "language": (
        lambda docs: identify_language(docs, fit_dictionaries(docs)),
        {
            (3, ""): {"lang_pred": "und", "score": 0, "rejected": True},
            (4, SHARED): {"lang_pred": "xx"},
        },
    ),
    "likelihood": (
        lambda docs: score_documents(docs, fit_masked_model(docs)),
        {
            (None, None): {
                "n_tokens": 0,
                "log_likelihood": 0,
                "pseudo_perplexity": None,
            },
            (1, SHARED): {"n_tokens": 80},
            (5, ROWS[6][1]): {"n_tokens": 200_080},
        },
    ),
    "resampling": (
        lambda docs: resample(
            docs, fit_importance(docs, docs.filter("doc_id = 1")), percent=100
        ),
        {
            (2, None): {"n_features": 0, "weight": 0, "rank": None},
            (None, None): {"n_words": 0, "rank": None},
            (None, SHARED): {"n_features": 159},
            (5, ROWS[6][1]): {"n_words": 200_080},
        },
    ),
    "toxicity": (
        lambda docs: score_toxicity(
            docs,
            fit_toxicity_model(
                docs,
                create_df(docs.sparkSession, LABELS, "doc_id long, toxic int"),
                SvmSettings(landmarks=100, hard_words=100),
            ),
        ),
        {
            (2, None): {"predicted": 0, "worst_word": None},
            (3, ""): {"predicted": 0},
            (1, SHARED): {"predicted": 0},
        },
    ),
}


@pytest.fixture(scope="module")
def rows_of(session):
    """Run the operators concurrently in a thread pool, since small jobs leave most cores idle."""

    def run_operator(name, rows):
        docs = create_df(session, rows, DDL).withColumns(
            dict.fromkeys([*CONFLICTING_COLUMNS, "a.b"], F.lit("mine"))
        )
        with scratch_scope(session):
            return CASES[name][0](docs).collect()

    pool = ThreadPoolExecutor(4)
    inputs = {"odd": ROWS, "empty": []}
    futures = {
        (name, kind): pool.submit(run_operator, name, rows)
        for kind, rows in inputs.items()
        for name in CASES
    }
    yield lambda *case: futures[case].result()
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_edge_case_rows_produce_expected_results(rows_of, name):
    rows = rows_of(name, "odd")
    assert Counter(tuple(row[:4]) for row in rows) == Counter(ROWS)
    assert len({column.lower() for column in rows[0].asDict()}) == len(rows[0])
    assert {
        row[column]
        for row in rows
        for column in ("row_id", "data", "key", "start", "a.b")
    } == {"mine"}
    first, second = (row for row in rows if row.doc_id == 1)
    assert first == second
    rows_by_key = {(row.doc_id, row.text): row for row in rows}
    for key, expected in CASES[name][1].items():
        assert {column: rows_by_key[key][column] for column in expected} == expected


@pytest.mark.parametrize("name", CASES)
def test_empty_input_returns_no_rows(rows_of, name):
    assert rows_of(name, "empty") == []
