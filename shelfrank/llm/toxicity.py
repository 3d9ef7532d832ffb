"""Toxicity scoring with a string-kernel SVM that also detects obfuscated insults."""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm import arrays
from shelfrank.llm.frames import chunks, materialize, temp_column_name, valid_utf8_text
from shelfrank.llm.insult_svm import InsultSvm, Sentences, SvmSettings, fit_insult_svm

_SENTENCE_END = r"[.!?]+\s+|\n"
_LETTERS = re.compile(r"[^\W\d_]+")

# Longer words are split into sliding windows of this many letters, with 50% overlap.
_PIECE_LETTERS = 32
_SPELLED_OUT_LETTERS = 3

# Each distinct word is scored once per chunk, so large chunks avoid more repeated work.
_CHUNK_BYTES = 1 << 22

# A text's score depends on its highest word margins and its length. The default coefficients are the
# calibration prior: only the highest margin counts, matching the SVM's own decision rule.
_NUM_WORST_WORDS = 3
_DEFAULT_COEFFICIENTS = np.array([4.0, 0.0, 0.0, 0.0, 0.0])
_L2_PENALTY = 1.0
_CALIBRATION_STEPS = 500


@dataclass(frozen=True)
class ToxicityModel:
    """A word-level SVM and the coefficients (``slopes``) that map a text's features to log odds."""

    svm: InsultSvm
    slopes: np.ndarray


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: SvmSettings = SvmSettings(),
    texts_per_label: int = 4000,
    chars_per_label: int = 10_000_000,
) -> ToxicityModel:
    """Train on the sentences of labelled documents; ``labels`` has ``doc_id, toxic`` (1 or 0).

    The training sample is bounded: for each label, whole texts are selected in id hash order, up to
    ``texts_per_label`` texts and ``chars_per_label`` characters. A text may be a single sentence.

    Null ids and null labels are ignored, null text is treated as empty, duplicate rows count once, and
    an id with both labels is toxic. If only one class contains words, all words get that label; if
    neither does, nothing is toxic.
    """
    known = labels.where("toxic IS NOT NULL").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    known = materialize(
        known.groupBy("doc_id").agg(
            F.max(F.col("toxic").cast("boolean")).alias("toxic")
        )
    )
    counts = dict(known.groupBy("toxic").count().collect())
    class_counts = np.array([counts.get(False, 0), counts.get(True, 0)])
    return _fit(
        *_sample_labelled_texts(
            docs, known, class_counts, texts_per_label, chars_per_label
        ),
        class_counts,
        settings,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (toxicity probability), ``predicted`` (1 if score >= 0.5) and ``worst_word``.

    Every word is scored case-insensitively, regardless of text length. Letters separated by spaces
    ('f o o l') or symbols ('fo.ol') are joined; the kernel handles other insertions and gaps.
    ``worst_word`` is the first word with the highest margin, or null if it is not an insult. Null and
    empty texts score like one harmless word. Scores depend only on the text, so duplicate rows match.
    Existing output columns are overwritten, and empty input gives empty output. No shuffle is needed.
    """

    @F.arrow_udf("score double, worst_word string")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lookup_table = model.svm.table()
        for chunk in chunks(
            (pa.record_batch({"text": texts}) for texts in batches),
            "text",
            _CHUNK_BYTES,
        ):
            features, worst_words = _evidence(chunk["text"], model.svm, lookup_table)
            scores = _logistic((features * model.slopes).sum(axis=1))
            yield pa.StructArray.from_arrays(
                [scores, worst_words.cast(pa.string())], ["score", "worst_word"]
            )

    temp_col = temp_column_name()
    score = F.col(temp_col).score
    output_cols = {
        "score": score,
        "predicted": (score >= 0.5).cast("int"),
        "worst_word": F.col(temp_col).worst_word,
    }
    return (
        docs.withColumn(temp_col, score_batches(valid_utf8_text()))
        .withColumns(output_cols)
        .drop(temp_col)
    )


def _sample_labelled_texts(
    docs: DataFrame,
    known: DataFrame,
    class_counts: np.ndarray,
    max_texts: int,
    max_chars: int,
) -> tuple[pa.Array, np.ndarray]:
    """Return sampled texts and their labels. Ids are sampled first, so only sampled texts are shuffled."""
    id_hash = F.xxhash64("doc_id")
    key_cols = ["doc_id", "version"]
    # Hashes are uniform, so a label's lowest fall well within this fraction, which bounds the broadcast size.
    fractions = F.lit(((2 * max_texts + 64) / class_counts.clip(1)).tolist())
    sampled_ids = F.broadcast(
        known.where(id_hash / 2.0**64 + 0.5 <= fractions[F.col("toxic").cast("int")])
    )
    candidates = (
        docs.select("doc_id", "text")
        .join(sampled_ids, "doc_id")
        .withColumn("text", valid_utf8_text())
    )
    candidates = candidates.withColumn("version", F.xxhash64("text"))
    metadata = candidates.select(
        *key_cols, "toxic", id_hash.alias("draw"), F.length("text").alias("size")
    ).distinct()
    metadata = (
        metadata.where(F.col("size") <= max_chars)
        .toArrow()
        .to_pandas()
        .sort_values(["draw", *key_cols])
    )
    sizes_by_label = metadata.groupby("toxic")["size"]
    selected = metadata[
        (sizes_by_label.cumcount() < max_texts) & (sizes_by_label.cumsum() <= max_chars)
    ]
    if selected.empty:
        return pa.array([], pa.string()), np.zeros(0, bool)
    selected_keys = F.broadcast(
        docs.sparkSession.createDataFrame(
            pa.table({name: selected[name] for name in key_cols})
        )
    )
    sample = candidates.join(selected_keys, key_cols, "left_semi").distinct().toArrow()
    sample = sample.sort_by([(name, "ascending") for name in key_cols])
    return sample["text"].combine_chunks(), sample["toxic"].to_numpy()


def _fit(
    texts: pa.Array,
    is_toxic: np.ndarray,
    class_counts: np.ndarray,
    settings: SvmSettings,
) -> ToxicityModel:
    """Fit the SVM and calibrate to the full dataset's ``class_counts`` (clean, toxic), not the sample's."""
    text_chunks = [
        chunk["text"] for chunk in chunks([pa.record_batch({"text": texts})], "text")
    ] or [texts]
    svm = fit_insult_svm(_tokenize_sentences(text_chunks), is_toxic, settings)
    labels = is_toxic.astype(np.int64)
    lookup_table = svm.table()
    features = np.concatenate(
        [_evidence(chunk, svm, lookup_table)[0] for chunk in text_chunks]
    )
    weights = (
        class_counts
        / max(class_counts.sum(), 1)
        * len(labels)
        / np.bincount(labels, minlength=2).clip(1)
    )
    return ToxicityModel(svm, _calibrate(features, labels, weights[labels]))


def _tokenize_sentences(text_chunks: list[pa.Array]) -> Sentences:
    """Tokenize one chunk at a time, limiting memory use to about three numbers per word."""
    words, word_counts, sentence_counts = [], [], []
    for texts in text_chunks:
        sentences = pc.split_pattern_regex(texts, _SENTENCE_END)
        vocabulary, word_ids, sentence_ids = _tokenize_words(sentences.flatten())
        words.append(pa.DictionaryArray.from_arrays(word_ids, vocabulary))
        word_counts.append(
            np.bincount(sentence_ids, minlength=len(sentences.flatten()))
        )
        sentence_counts.append(sentences.value_lengths().to_numpy())
    merged = pa.chunked_array(words).unify_dictionaries().combine_chunks()
    sentences, texts = (
        np.arange(len(counts), dtype=np.int32).repeat(counts)
        for counts in map(np.concatenate, (word_counts, sentence_counts))
    )
    return Sentences(
        merged.dictionary, merged.indices.to_numpy(), sentences, texts[sentences]
    )


def _tokenize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary and, for each word in order, its vocabulary index and source text index."""
    token_lists = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
    tokens = pc.ascii_trim(token_lists.flatten(), string.punctuation)
    tokens, text_ids = _join_spelled_out(tokens, token_lists.offsets.to_numpy())
    encoded = pc.ascii_lower(tokens).dictionary_encode()
    distinct = pc.utf8_lower(encoded.dictionary)
    codes = encoded.indices.to_numpy()
    is_plain = pc.and_(
        pc.utf8_is_alpha(distinct),
        pc.less_equal(pc.utf8_length(distinct), _PIECE_LETTERS),
    )
    irregular_idx = np.flatnonzero(~is_plain.to_numpy(zero_copy_only=False))
    variants = pa.array(
        map(_token_variants, distinct.take(irregular_idx).to_pylist()),
        pa.list_(pa.large_string()),
    )
    encoded_words = pa.concat_arrays(
        [variants.flatten(), distinct.filter(is_plain)]
    ).dictionary_encode()
    starts = (
        len(variants.flatten()) + is_plain.to_numpy(zero_copy_only=False).cumsum() - 1
    )
    counts = np.ones(len(distinct), np.int64)
    offsets = variants.offsets.to_numpy()
    starts[irregular_idx], counts[irregular_idx] = offsets[:-1], np.diff(offsets)
    word_ids = encoded_words.indices.to_numpy()[
        arrays.concat_ranges(starts[codes], counts[codes])
    ]
    return encoded_words.dictionary, word_ids, text_ids.repeat(counts[codes])


def _join_spelled_out(
    tokens: pa.Array, text_offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Merge runs of single-character tokens; return the tokens and their source text indices."""
    data, offsets = arrays.flatten_bytes(tokens)
    starts, ends = arrays.find_true_runs(
        pc.utf8_length(tokens).to_numpy() == 1, text_offsets
    )
    is_word = ends - starts >= _SPELLED_OUT_LETTERS
    interior_idx = arrays.concat_ranges(
        starts[is_word] + 1, (ends - starts)[is_word] - 1
    )
    offsets = np.delete(offsets, interior_idx)
    text_ids = np.arange(len(text_offsets) - 1).repeat(np.diff(text_offsets))
    joined = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return joined, np.delete(text_ids, interior_idx)


def _token_variants(token: str) -> list[str]:
    """Return a token's letter runs both split and joined, as symbols may delimit words or obfuscate one."""
    parts = _LETTERS.findall(token)
    step = _PIECE_LETTERS // 2
    words = parts if len(parts) < 2 else [*parts, "".join(parts)]
    return [
        word[i : i + _PIECE_LETTERS]
        for word in words
        for i in range(0, max(len(word) - step, 1), step)
    ]


def _evidence(
    texts: pa.Array, svm: InsultSvm, lookup_table: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return each text's features (top margins floored at -1, log word count, intercept) and worst word."""
    vocabulary, word_ids, text_ids = _tokenize_words(texts)
    margins = svm.margins(vocabulary, lookup_table)[word_ids]
    candidates = np.flatnonzero(margins > -1)
    candidates = candidates[np.lexsort((-margins[candidates], text_ids[candidates]))]
    ranks = np.arange(len(candidates)) - np.searchsorted(
        text_ids[candidates], text_ids[candidates]
    )
    top_margins = np.full((len(texts), _NUM_WORST_WORDS), -1.0)
    worst_word_ids = np.full(len(texts), -1)
    top_idx = candidates[ranks < _NUM_WORST_WORDS]
    worst_idx = candidates[(ranks == 0) & (margins[candidates] > 0)]
    top_margins[text_ids[top_idx], ranks[ranks < _NUM_WORST_WORDS]] = margins[top_idx]
    worst_word_ids[text_ids[worst_idx]] = word_ids[worst_idx]
    log_lengths = np.log(np.bincount(text_ids, minlength=len(texts)).clip(1))
    features = np.column_stack([top_margins, log_lengths, np.ones(len(texts))])
    return features, vocabulary.take(pa.array(worst_word_ids, mask=worst_word_ids < 0))


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _calibrate(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression, using a fixed upper bound on the Hessian so steps never overshoot."""
    hessian_bound = features.T * weights @ features / 4 + _L2_PENALTY * np.eye(
        len(_DEFAULT_COEFFICIENTS)
    )
    inverse = np.linalg.inv(hessian_bound)
    coefs = _DEFAULT_COEFFICIENTS
    for _ in range(_CALIBRATION_STEPS):
        residuals = weights * (_logistic(features @ coefs) - labels)
        coefs = coefs - inverse @ (
            features.T @ residuals + _L2_PENALTY * (coefs - _DEFAULT_COEFFICIENTS)
        )
    return coefs
