import re
from collections import Counter

import pytest

from shelfrank.llm import queries
from shelfrank.llm.quality import apply_quality_rules
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    SAMPLE_DIR,
    create_df,
    generate_text,
    run_sql,
    read_sample_table,
    read_sample_texts,
    words,
)

# Synthetic texts, most of them deliberately low quality.
CLEAN_TEXT = " of ".join(words(30, 1))
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "a a a a a",
    "a a a a a a",
    "a b c d e x a b c d e f y b c d e f",
    "line\nline\r\nline\n \n \nline",
    "é😀\xa0x y #*$%&|<>\x0bz\x1cw",
    f"{generate_text(5, 2)} {generate_text(40, 3)} {generate_text(5, 2)}",
    f"{generate_text(5, 2)} {generate_text(39, 3)} {generate_text(5, 2)}",
    f"{generate_text(3000, 4)}\n" * 3,
]


def test_sample_document_counts_match_reference_sql(spark):
    expected = run_sql("quality_counts", documents=read_sample_table())
    actual = queries.document_quality(spark, SAMPLE_DIR)
    assert_same_rows(actual.select(expected.column_names), expected)
    assert 0.7 < actual.filter("kept").count() / len(expected) < 1
    assert actual.filter("kept AND base_failed").isEmpty()


def test_edge_case_counts_match_reference_sql(spark):
    docs = create_df(spark, enumerate(EDGE_CASE_TEXTS))
    expected = run_sql("quality_counts", documents=docs.toArrow())
    assert_same_rows(apply_quality_rules(docs).select(expected.column_names), expected)


def test_each_default_rule_flags_violating_text(spark):
    lines = [f"the {generate_text(2, seed)}" for seed in range(12)]
    texts_by_rule = {
        "": CLEAN_TEXT,
        "n_words": "the end of it all, sadly",
        "mean_word_length": " of ".join(word * 9 for word in words(30, 1)),
        "symbol_ratio": CLEAN_TEXT.replace(" of ", "## of "),
        "stop_word_ratio": generate_text(40, 1),
        "dup_line_ratio": "\nmenu\n".join(lines),
        "bullet_line_ratio": "\n".join(f"• {line}" for line in lines),
        "ellipsis_line_ratio": "...\n".join(lines),
    }
    rows = apply_quality_rules(
        create_df(spark, texts_by_rule.items(), "rule string, text string")
    ).collect()
    assert [(",".join(row.failed_rules), row.kept) for row in rows] == [
        (rule, not rule) for rule in texts_by_rule
    ]


def test_thresholds_are_configurable_and_inclusive(spark):
    docs = create_df(spark, [(1, CLEAN_TEXT)])
    rules_df = create_df(
        spark,
        [("n_words", 59.0, 59.0), ("n_lines", 2.0, None)],
        "m string, low double, high double",
    )
    assert apply_quality_rules(docs, rules_df.collect()).first().failed_rules == [
        "n_lines"
    ]
    assert apply_quality_rules(docs, []).first().kept
    with pytest.raises(ValueError, match="Unknown measures"):
        apply_quality_rules(docs, [("beauty", 1, None)])


def test_filter_computes_metrics_once_without_shuffle_or_python_udf(spark, capsys):
    queries.document_quality(spark, SAMPLE_DIR).filter("kept").explain()
    plan = capsys.readouterr().out
    assert plan.count("split(") == 1
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))


def brute_force_quality_counts(text):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    counts = (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        len(repeated_positions),
        len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens),
    )


def test_counts_match_brute_force(spark):
    texts = [*EDGE_CASE_TEXTS, *read_sample_texts().values()]
    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    actual = apply_quality_rules(create_df(spark, enumerate(texts))).select(
        "doc_id", *columns
    )
    assert_same_rows(
        actual,
        [(n, *brute_force_quality_counts(text or "")) for n, text in enumerate(texts)],
    )
