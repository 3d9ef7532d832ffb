"""Queries that run the corpus operators on a directory of Parquet tables: one row per document, page or node."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.decontamination import flag_contamination
from shelfrank.llm.exact_repeats import remove_exact_repeats
from shelfrank.llm.importance import HashedNgrams, fit_importance, resample
from shelfrank.llm.language import fit_dictionaries, identify_language
from shelfrank.llm.masked_scoring import fit_masked_model, score_documents
from shelfrank.llm.mixing import cyclic_weights, plan_mix
from shelfrank.llm.near_duplicates import group_near_duplicates
from shelfrank.llm.near_repeats import remove_near_repeats
from shelfrank.llm.prefix_trie import build_prefix_trie
from shelfrank.llm.quality import apply_quality_rules
from shelfrank.llm.toxicity import fit_toxicity_model, score_toxicity
from shelfrank.llm.warc import PAGE_URN, read_archives, write_archives
from shelfrank.sources.scratch import scratch_path

# Weights assigned round-robin to sources in name order.
SOURCE_WEIGHTS = (3, 1, 2)

# Exceeds the record size of the longest text Spark can hold.
_ANY_PAGE_BYTES = 1 << 32


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality measures and whether it passes the default rules."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = apply_quality_rules(read_corpus_table(spark, data_dir))
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", failed_rules)


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to scratch WARC archives, with duplicates as revisit records, and read them back.

    No page exceeds the size limit. The archives are newly written, so a gap raises an error instead of
    dropping a row.
    """

    def parse_page_id(col_name: str) -> Column:
        return F.substring_index(col_name, PAGE_URN, -1).try_cast("long")

    archive_dir = scratch_path(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    error_message = F.format_string(
        "%s has a gap at byte %d: %s", "path", "offset", "problem"
    )
    records = read_archives(spark, archive_dir, _ANY_PAGE_BYTES)
    records = records.filter(
        F.when(F.isnull("problem"), True).otherwise(F.raise_error(error_message))
    )
    return records.select(
        parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        parse_page_id("refers_to").alias("refers_to"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mix sized at 150% of the corpus."""
    docs = read_corpus_table(spark, data_dir)
    mix_plan = plan_mix(
        docs, cyclic_weights(docs, SOURCE_WEIGHTS), budget=1.5, max_rate=2
    )
    return mix_plan.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document overlaps a benchmark item."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    flagged = flag_contamination(docs, benchmark)
    return flagged.select(
        "doc_id", "contaminated", "n_items", "longest_overlap", "item_id"
    )


def exact_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings that occur earlier in the corpus and summarize what remains per document."""
    deduplicated = remove_exact_repeats(
        read_corpus_table(spark, data_dir), min_bytes=100
    )
    return deduplicated.selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with at least 80% Jaccard similarity on 4-word shingles and keep the first per group."""
    grouped = group_near_duplicates(
        read_corpus_table(spark, data_dir), shingle_words=4, min_percent=80
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def near_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that are near duplicates of earlier ones and list their source documents."""
    deduplicated = remove_near_repeats(read_corpus_table(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "source_ids", "kept_text"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out 25% of the documents from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_language(docs, fit_dictionaries(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a masked language model on all documents and use it to score each one."""
    docs = read_corpus_table(spark, data_dir)
    scored = score_documents(docs, fit_masked_model(docs))
    return scored.select("doc_id", "n_tokens", "log_likelihood", "pseudo_perplexity")


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every distinct conversation prefix with the tokens saved by sharing it."""
    return build_prefix_trie(
        read_corpus_table(spark, data_dir, "conversations")
    ).with_end_digests()


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unigram importance weights against the benchmark and draw a 10% weighted sample of documents."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    model = fit_importance(
        docs, benchmark, HashedNgrams(shortest=1, longest=1, buckets=10_000)
    )
    sampled = resample(docs, model, percent=10, min_words=20, seed=2024)
    return sampled.select("doc_id", "n_features", "weight", "score", "rank")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out 20% of the labels from training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
    scored = score_toxicity(docs, fit_toxicity_model(docs, labels.filter(~held_out)))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "worst_word"
    )
