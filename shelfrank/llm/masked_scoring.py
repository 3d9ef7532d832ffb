"""Score documents by masked pseudo-likelihood (Salazar, Liang, Nguyen and Kirchhoff, 2020).

Each word is predicted from its left and right context: a window network gives the probability of the word's
frequency class, and corpus counts give the probability of the word within that class. The counts cover
every word of every document. The network is also trained on every document: rows are hash-partitioned
across model replicas, which are trained in separate tasks and averaged several times per pass.
"""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.scores import bucket
from shelfrank.llm import arrays
from shelfrank.llm.frames import (
    ROW_KEY,
    join_results,
    chunks,
    key_columns,
    map_chunks,
    materialize,
    valid_utf8_text,
)
from shelfrank.llm.window_network import WindowNetwork

_SCORING_BATCH_SIZE = 1024
_COPIES_PER_SUM = 64

# Cross-task sums use fixed point (millionths) so the result is independent of summation order.
_FIXED_POINT_SCALE = 1e6


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for training a masked model.

    The broadcast lexicon holds at most ``frequent_words`` words, of which ``input_words`` have their own
    embeddings; counts for all other words stay in a DataFrame. Each pass masks a different ``mask_rate``
    fraction of each text's words until all have been covered. Each replica processes about
    ``words_per_copy`` words per averaging round.
    """

    frequent_words: int = 1 << 18
    input_words: int = 2048
    classes: int = 48
    radius: int = 2
    mask_rate: float = 0.15
    passes: int = 1
    averagings_per_pass: int = 3
    words_per_copy: int = 1 << 20
    batch_size: int = 512
    learning_rate: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class MaskedModel:
    """A fitted model. ``lexicon`` holds frequent-word lookup arrays; ``rare_words`` has ``word, count``."""

    network: WindowNetwork
    parameters: np.ndarray
    lexicon: Broadcast
    rare_words: DataFrame
    rare_total: int


def fit_masked_model(
    docs: DataFrame, training: TrainingSettings = TrainingSettings()
) -> MaskedModel:
    """Count the words in all texts, ignoring case and punctuation, and train the network on the full corpus.

    The result is independent of input partitioning. Input with no words produces an untrained model.
    """
    texts = docs.select(valid_utf8_text().alias("text"))
    counts = map_chunks(
        texts, "text", _count_words, "word long, count long", chunk_bytes=1 << 23
    )
    counts = materialize(counts.groupBy("word").agg(F.sum("count").alias("count")))
    is_frequent = F.col("count") > _rare_count_threshold(
        counts, training.frequent_words
    )
    rare_words = counts.filter(~is_frequent)
    # Reserve one extra count for out-of-vocabulary words.
    rare_total = (rare_words.agg(F.sum("count")).first()[0] or 0) + 1
    lexicon, class_counts = _build_lexicon(
        counts.filter(is_frequent).toArrow(), rare_total, training
    )
    lexicon = docs.sparkSession.sparkContext.broadcast(lexicon)

    network = WindowNetwork(
        1 + training.classes + training.input_words, training.classes, training.radius
    )
    parameters = network.initial(class_counts, training.seed)
    rounds_per_pass = training.averagings_per_pass
    row_hash = F.xxhash64("doc_id", "text")
    total_words = counts.agg(F.sum("count")).first()[0] or 1
    n_replicas = math.ceil(total_words / rounds_per_pass / training.words_per_copy)
    for step in range(training.passes * rounds_per_pass):
        round_df = docs.filter(
            F.pmod(row_hash, rounds_per_pass) == step % rounds_per_pass
        )
        round_df = round_df.select(
            row_hash.alias("draw"), valid_utf8_text().alias("text")
        )
        partitioned_df = round_df.repartitionById(
            n_replicas, bucket(n_replicas, "draw")
        ).sortWithinPartitions("draw")
        train = functools.partial(_train, network, parameters, lexicon, training, step)
        sums = _add_up(materialize(partitioned_df.mapInArrow(train, "sums binary")))
        if sums is not None:
            parameters = parameters + (sums[1:] / _FIXED_POINT_SCALE / sums[0]).astype(
                np.float32
            )
    return MaskedModel(network, parameters, lexicon, rare_words, rare_total)


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Add ``n_tokens``, the total ``log_likelihood`` (natural log) and ``pseudo_perplexity``.

    Every word is scored, regardless of text length. Out-of-vocabulary words get a count of 1. Texts that
    are null, empty or have no words get 0 tokens, a log-likelihood of 0 and a null perplexity. Scores depend
    only on the text, so duplicate rows get the same result and ids may be null. Existing output columns are
    overwritten, and empty input produces empty output.
    """
    texts = docs.select(*key_columns(), valid_utf8_text().alias("text"))
    score_batch = functools.partial(
        _score, model.network, model.parameters, model.lexicon
    )
    ddl = "row_id long, version int, n_tokens long, total long, rare array<long>"
    scored = materialize(
        map_chunks(texts, "text", score_batch, ddl).dropDuplicates(ROW_KEY)
    )
    rare_df = scored.select(*ROW_KEY, F.explode("rare").alias("word")).join(
        model.rare_words, "word", "left"
    )
    within_class = (
        F.log(F.coalesce("count", F.lit(1)) / model.rare_total) * _FIXED_POINT_SCALE
    )
    rare_scores = rare_df.select(
        *ROW_KEY, F.lit(0).alias("n_tokens"), within_class.cast("long").alias("total")
    )
    grouped = rare_scores.unionByName(scored.drop("rare")).groupBy(*ROW_KEY)
    results_df = grouped.agg(
        F.sum("n_tokens").alias("n_tokens"),
        (F.sum("total") / _FIXED_POINT_SCALE).alias("log_likelihood"),
    )
    perplexity = F.exp(-F.try_divide("log_likelihood", "n_tokens"))
    return join_results(docs, materialize(results_df)).withColumn(
        "pseudo_perplexity", perplexity
    )


def _count_words(texts: pa.RecordBatch) -> tuple:
    hashes = [
        arrays.tokenize_without_punctuation(chunk["text"]).hashes
        for chunk in chunks([texts], "text")
    ]
    return np.unique(np.concatenate(hashes).view(np.int64), return_counts=True)


def _rare_count_threshold(counts: DataFrame, max_vocab_size: int) -> int:
    """Return the lowest count exceeded by at most ``max_vocab_size`` words."""
    histogram = counts.groupBy("count").agg(F.count("*").alias("words"))
    top_bins = histogram.orderBy(F.desc("count")).limit(max_vocab_size + 1).toArrow()
    rare_counts = top_bins["count"].to_numpy()[
        np.cumsum(top_bins["words"].to_numpy()) > max_vocab_size
    ]
    return int(rare_counts.max(initial=0))


def _build_lexicon(
    word_counts: pa.Table, rare_total: int, training: TrainingSettings
) -> tuple[dict, np.ndarray]:
    """Return lookup arrays sorted by word hash, with a final entry for all rare words, and the class counts.

    Classes are bins of roughly equal mass in descending frequency order; the last holds the rare words.
    Input id 0 is padding at text boundaries, followed by ids for the classes and then for individual words.
    """
    word_counts = word_counts.sort_by([("count", "descending"), ("word", "ascending")])
    words = word_counts["word"].to_numpy().view(np.uint64)
    counts = word_counts["count"].to_numpy()
    bins = (
        arrays.sizes_to_bounds(counts)[:-1]
        * (training.classes - 1)
        // max(counts.sum(), 1)
    )
    classes = np.append(bins, training.classes - 1)
    counts = np.append(counts, rare_total)
    class_counts = np.bincount(classes, counts, training.classes)
    ranks = np.arange(len(classes))
    input_ids = 1 + np.where(
        ranks < min(training.input_words, len(words)), training.classes + ranks, classes
    )
    order = np.append(np.argsort(words), len(words))
    hashes = np.append(words, ~np.uint64(0))[order]
    shift = 62 - len(words).bit_length()
    lexicon = {
        "hashes": hashes,
        "shift": shift,
        "first_slots": np.searchsorted(
            hashes >> shift, np.arange(1 << 64 - shift, dtype=np.uint64)
        ),
        "inputs": input_ids[order],
        "classes": classes[order],
        "within_class": np.log(counts / class_counts[classes])[order],
    }
    return lexicon, class_counts


def _encode(
    texts: pa.Array, lexicon: dict, radius: int
) -> tuple[arrays.TokenizedTexts, np.ndarray, np.ndarray]:
    """Tokenize texts and return the tokens, their lexicon slots and the input ids of each token's context."""
    tokens = arrays.tokenize_without_punctuation(texts)
    vocab_hashes = lexicon["hashes"]
    slots = lexicon["first_slots"][(tokens.hashes >> lexicon["shift"]).view(np.int64)]
    pending = np.flatnonzero(vocab_hashes[slots] < tokens.hashes)
    while len(pending):
        slots[pending] += 1
        pending = pending[vocab_hashes[slots[pending]] < tokens.hashes[pending]]
    slots[vocab_hashes[slots] != tokens.hashes] = len(vocab_hashes) - 1
    positions = arrays.concat_ranges(
        tokens.bounds[:-1] + radius * np.arange(1, len(texts) + 1),
        np.diff(tokens.bounds),
    )
    padded_ids = np.zeros(len(slots) + radius * (len(texts) + 1), np.int64)
    padded_ids[positions] = lexicon["inputs"][slots]
    offsets = [offset for offset in range(-radius, radius + 1) if offset]
    return (
        tokens,
        slots,
        np.column_stack([padded_ids[positions + offset] for offset in offsets]),
    )


def _train(
    network: WindowNetwork,
    start: np.ndarray,
    lexicon: Broadcast,
    training: TrainingSettings,
    step: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run AdaGrad on one partition. Yield the update count followed by the count-weighted parameter delta."""
    epoch, round_idx = divmod(step, training.averagings_per_pass)
    shuffle_rng, mask_rng = (
        np.random.default_rng([training.seed, *key])
        for key in ((step, 0), (round_idx, 1))
    )
    parameters = start.copy()
    grad_sq_sum = np.full_like(start, 1e-4)
    n_updates = 0
    for chunk in chunks(batches, "text"):
        _, slots, contexts = _encode(chunk["text"], lexicon.value, network.radius)
        mask_offsets = (mask_rng.random(len(slots)) - epoch * training.mask_rate) % 1
        masked = shuffle_rng.permutation(
            np.flatnonzero(mask_offsets < training.mask_rate)
        )
        for batch_start in range(0, len(masked), training.batch_size):
            minibatch = masked[batch_start : batch_start + training.batch_size]
            gradient = network.gradient(
                parameters,
                contexts[minibatch],
                lexicon.value["classes"][slots[minibatch]],
            )
            gradient *= len(minibatch) / training.batch_size
            grad_sq_sum += gradient * gradient
            parameters -= training.learning_rate * gradient / np.sqrt(grad_sq_sum)
            n_updates += 1
    if n_updates:
        delta = np.rint((parameters - start) * _FIXED_POINT_SCALE).astype(np.int64)
        yield pa.record_batch({"sums": [(np.append(1, delta) * n_updates).tobytes()]})


def _sum_updates(rows: pa.Table) -> np.ndarray:
    return sum(np.frombuffer(row.as_buffer(), np.int64) for row in rows["sums"])


def _add_up(copies: DataFrame) -> np.ndarray | None:
    """Sum the replicas' update arrays by tree reduction, limiting how many any one process receives."""

    def sum_group(rows: pa.Table) -> pa.Table:
        return pa.table({"sums": [_sum_updates(rows).tobytes()]})

    while (count := copies.count()) > _COPIES_PER_SUM:
        group_id = F.pmod(
            F.xxhash64("sums", "_metadata.file_name"),
            math.ceil(count / _COPIES_PER_SUM),
        )
        copies = materialize(
            copies.withColumn("group", group_id)
            .groupBy("group")
            .applyInArrow(sum_group, "sums binary")
        )
    return _sum_updates(copies.toArrow()) if count else None


def _score(
    network: WindowNetwork,
    parameters: np.ndarray,
    lexicon: Broadcast,
    rows: pa.RecordBatch,
) -> list:
    """Sum log probabilities per text and list its rare words, whose within-class terms the caller adds."""
    tokens, slots, contexts = _encode(rows["text"], lexicon.value, network.radius)
    log_probs = lexicon.value["within_class"][slots]
    classes = lexicon.value["classes"][slots]
    for batch_start in range(0, len(slots), _SCORING_BATCH_SIZE):
        minibatch = slice(batch_start, batch_start + _SCORING_BATCH_SIZE)
        log_probs[minibatch] += network.log_probabilities(
            parameters, contexts[minibatch], classes[minibatch]
        )
    totals = np.diff(
        arrays.sizes_to_bounds(
            np.rint(log_probs * _FIXED_POINT_SCALE).astype(np.int64)
        )[tokens.bounds]
    )
    rare_idx = np.flatnonzero(slots == len(lexicon.value["hashes"]) - 1)
    rare_words = pa.ListArray.from_arrays(
        np.searchsorted(rare_idx, tokens.bounds), tokens.hashes[rare_idx].view(np.int64)
    )
    return [*rows.select(ROW_KEY).columns, np.diff(tokens.bounds), totals, rare_words]
