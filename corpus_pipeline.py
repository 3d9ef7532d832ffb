"""From raw documents to a training mix: language, near duplicates, repeats, benchmark leaks, weights.

Each stage takes (spark, docs, sf_dir) and works on all that the stage before it kept. All but the last
return the columns of their input, also those that have the name of an operator's result. Repeated rows
share their fate, except that the near-duplicate stage keeps only one. Texts of any length are handled
whole, ties go to the smaller id, and an empty table stays empty.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.decontamination import flag_contamination
from shelfrank.llm.exact_repeats import remove_exact_repeats
from shelfrank.llm.frames import ROW_KEY, key_columns, materialize
from shelfrank.llm.language import fit_dictionaries, identify_language
from shelfrank.llm.mixing import cyclic_weights, mix_sources
from shelfrank.llm.near_duplicates import group_near_duplicates
from shelfrank.llm.queries import SOURCE_WEIGHTS, read_corpus_table
from shelfrank.operators.ranking import top_k
from shelfrank.session import build_session
from shelfrank.sources.scratch import scratch_path, scratch_scope


def _pack_columns(docs: DataFrame, *shown: str) -> DataFrame:
    """Select the id, text and ``shown`` columns, packing the rest in a struct to avoid name collisions."""
    passthrough_cols = docs.drop("text").columns
    return docs.select(
        "doc_id",
        "text",
        *shown,
        F.struct(*map(_quote_identifier, passthrough_cols)).alias("others")
    )


def _unpack_columns(
    packed_df: DataFrame, original_df: DataFrame, *extra_cols: str
) -> DataFrame:
    return packed_df.select("text", "others.*", *extra_cols).select(
        *map(_quote_identifier, original_df.columns), *extra_cols
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit dictionaries on the labelled texts, then drop texts with no letters or no clear language.

    A null label does not cause a text to be dropped. If all labels are null, no language is identified.
    """
    identified_df = identify_language(_pack_columns(docs), fit_dictionaries(docs))
    return _unpack_columns(identified_df.filter("NOT rejected"), docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with at least 80% similarity on 5-word shingles, keeping the smallest id.

    Null texts, empty texts and rows with a null id are kept. Rows with the same id and text are reduced to one.
    """
    keyed_df = _pack_columns(docs).select("*", *key_columns())
    if not keyed_df.groupBy(*ROW_KEY).count().filter("count > 1").isEmpty():
        keyed_df = materialize(
            top_k(keyed_df, ROW_KEY, [F.col("others").cast("string")], 1)
        )
    return _unpack_columns(
        group_near_duplicates(keyed_df, shingle_words=5, min_percent=80).filter("kept"),
        docs,
    )


def cut_exact_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen 100-byte substrings, update ``n_chars``, and drop fully removed documents.

    Null, empty and short texts, and rows with a null id, pass through unchanged.
    """
    deduped_df = remove_exact_repeats(_pack_columns(docs), min_bytes=100).filter(
        "n_removed = 0 OR n_removed < n_bytes"
    )
    result_df = _unpack_columns(deduped_df.withColumn("text", F.col("kept_text")), docs)
    if "n_chars" not in docs.columns:
        return result_df
    return result_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap a benchmark item in ``sf_dir``. Null and empty texts are kept."""
    flagged_df = flag_contamination(
        _pack_columns(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _unpack_columns(flagged_df.filter("NOT contaminated"), docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the source weights, treating null as its own source.

    Adds or replaces ``size`` (word count) and ``copy`` (copy number); all other columns are preserved.
    Null and empty texts have size 0 and are sampled like any other text.
    """
    input_df = docs.drop("size", "copy")
    weights = cyclic_weights(docs, SOURCE_WEIGHTS)
    mixed_df = mix_sources(
        _pack_columns(input_df, "source"), weights, budget=1.5, max_rate=2
    )
    return _unpack_columns(mixed_df, input_df, "size", "copy")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", keep_identified_languages),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_exact_repeats),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each as Parquet on shared storage.

    A stage's intermediate tables are removed as soon as its result is written.
    """
    docs = read_corpus_table(spark, sf_dir)
    for name, apply_stage in STAGES:
        path = scratch_path(spark, name)
        with scratch_scope(spark):
            result_df = apply_stage(spark, docs, sf_dir)
            result_df.write.parquet(path)
        docs = spark.read.schema(result_df.schema).parquet(path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the mix")
    options = parser.parse_args()
    spark = build_session()
    with scratch_scope(spark):
        run(spark, options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()
