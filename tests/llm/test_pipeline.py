import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfrank.llm.frames import materialize
from tests.llm.corpus import (
    SAMPLE_DIR,
    create_df,
    generate_text,
    read_sample_table,
    replace_words,
)

DDL = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = [
    "score",
    "kept",
    "spans",
    "others",
    "row_id",
    "rank",
    "item_id",
    "a.b",
]
CONFLICTING_COLUMNS += ["target", "rate", "copies", "source_size"]


@pytest.fixture
def data_dir(spark, tmp_path):
    benchmark = create_df(
        spark, [(1, generate_text(14, "exam"))], "item_id long, text string"
    )
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    texts = {doc_id: generate_text(200, doc_id) for doc_id in range(10)}
    texts |= {
        10: None,
        11: "",
        12: "1234 5678",
        13: texts[1],
        14: replace_words(texts[2], [50]),
    }
    texts |= {
        15: f"{generate_text(99, 15)}|{texts[3][:400]}",
        16: texts[4][:300],
        17: f"{generate_text(99, 17)} {generate_text(14, 'exam')}",
    }
    texts |= {18: generate_text(50_000, 18), None: generate_text(200, "no id")}
    rows = [
        (n, text, None if n == 5 else "xx", "web" if n else None, None)
        for n, text in texts.items()
    ]
    docs = create_df(spark, rows + rows[:2], DDL).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine"))
    )
    columns, remaining_ids = docs.columns, set(texts)
    for (name, apply_stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{10, 11, 12}, {13, 14}, {16}, {17}]
    ):
        docs, remaining_ids = (
            materialize(apply_stage(spark, docs, data_dir)),
            remaining_ids - dropped_ids,
        )
        actual = docs.collect()
        assert (
            docs.columns == columns and {row.doc_id for row in actual} == remaining_ids
        ), name
    assert len(actual) == len(remaining_ids) and {
        row[name] for row in actual for name in CONFLICTING_COLUMNS
    } == {"mine"}
    assert {row.doc_id: row.text for row in actual} == {
        n: texts[n] for n in remaining_ids
    } | {15: f"{generate_text(99, 15)}|"}
    assert all(row.n_chars == len(row.text) for row in actual)
    mixed_rows = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).collect()
    assert {row.doc_id for row in mixed_rows} == remaining_ids and {
        row["copy"] for row in mixed_rows
    } == {1, 2}


@pytest.mark.parametrize(("name", "apply_stage"), corpus_pipeline.STAGES[1:])
def test_downstream_stage_preserves_null_and_empty_texts_and_all_columns(
    spark, data_dir, name, apply_stage
):
    texts = {1: None, 2: "", 3: generate_text(60, 3), None: None}
    rows = [(n, text, None, None, None) for n, text in texts.items()]
    docs = create_df(spark, rows * 2, DDL)
    actual = apply_stage(
        spark,
        docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine"))),
        data_dir,
    ).collect()
    assert {row.doc_id: row.text for row in actual} == texts
    assert {row[column] for row in actual for column in CONFLICTING_COLUMNS} == {"mine"}


def test_deduplicates_rows_with_only_id_and_text_columns(spark, data_dir):
    docs = create_df(spark, [(1, generate_text(30, 1))] * 2)
    assert corpus_pipeline.drop_near_duplicates(
        spark, docs, data_dir
    ).collect() == docs.take(1)


def test_empty_corpus_produces_empty_mix(spark, data_dir):
    create_df(spark, [], DDL).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).isEmpty()


def test_sample_corpus_is_deduplicated_and_mixed(spark):
    mixed_df = corpus_pipeline.run(spark, SAMPLE_DIR)
    assert mixed_df.columns == [*read_sample_table().column_names, "size", "copy"]
    original_texts = [row.text for row in mixed_df.filter("copy = 1").collect()]
    assert (
        len(read_sample_table()) / 2
        < len(set(original_texts))
        == len(original_texts)
        < len(read_sample_table())
    )
