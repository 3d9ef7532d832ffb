"""Mixing sources to target weights by repeating and sampling whole documents, with built-in functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.frames import WORD_PATTERN, join_results, key_columns, materialize
from shelfrank.operators.ranking import add_row_numbers

_DRAW_BITS = 53


def _word_count() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )


def _source_join_key() -> Column:
    """The source in a form in which null joins with null."""
    return F.array(F.col("source").cast("string"))


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """``source, weight``: the sources in code point order, null last, take the weights in turn."""
    sources = materialize(docs.select("source").distinct())
    numbered, _ = add_row_numbers(sources, [F.col("source").asc_nulls_last()])
    weight = F.lit([float(weight) for weight in cycle])[
        (F.col("position") - 1) % len(cycle)
    ]
    return numbered.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.5,
    max_rate: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Add ``size`` in words, the source's ``source_size, target, rate``, and the number of ``copies``.

    The sources share ``budget`` times all words by their ``weights`` (``source, weight``). No target
    exceeds ``max_rate`` times its source's size; the excess goes to the others by weight. A document
    gets floor(rate) copies, and one more if a hash of its id falls below the rate's fraction.

    Null is a source like any other. A source without a positive weight gets nothing; of several weights
    for a source the largest counts. A null or empty text has size 0, long ones are counted in full, and
    a source without words has rate 0. A row without an id draws by its text. Repeated rows each count
    and draw alike. Columns with the names of results are replaced, and an empty table stays empty.
    """
    if budget < 0 or max_rate < 0:
        raise ValueError("The budget and the largest rate cannot be negative")
    sizes = docs.groupBy(_source_join_key().alias("key")).agg(
        F.sum(_word_count()).alias("source_size")
    )
    usable = weights.filter("weight > 0 AND weight < double('inf')")
    shares = usable.groupBy(_source_join_key().alias("key")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = materialize(sizes.join(shares, "key", "left").fillna({"weight": 0.0}))
    target = _allocate_targets(sources, budget, max_rate)
    rate = F.coalesce(F.try_divide(target, F.col("source_size")), F.lit(0.0))
    rates = sources.select(
        "key", "source_size", target.alias("target"), rate.alias("rate")
    )
    draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), key_columns()[0]), 64 - _DRAW_BITS)
        / 2**_DRAW_BITS
    )
    copies = F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("long")
    return join_results(docs, rates, {"key": _source_join_key()}).withColumns(
        {"size": _word_count(), "copies": copies}
    )


def mix_sources(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each row of ``plan_mix`` as often as it has copies, with ``copy`` from 1."""
    taken = plan_mix(docs, weights, **options).filter("copies > 0")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))


def _allocate_targets(sources: DataFrame, budget: float, max_rate: float) -> Column:
    """Raise the words per unit of weight until no further source reaches its limit."""
    limit = F.col("source_size") * float(max_rate)
    weight = F.col("weight")
    share, n_full = F.lit(0.0), -1
    while True:
        full = share > limit
        total, fixed, free_weight, count = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(full, limit)),
            F.sum(F.when(~full, weight)),
            F.count_if(full),
        ).first()
        if count <= n_full or not free_weight:
            return F.least(share, limit)
        share = (budget * total - (fixed or 0.0)) * weight / free_weight
        n_full = count
