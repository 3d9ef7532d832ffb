"""Train/test splits of user-book pairs. Each split function adds a ``split`` column."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from shelfrank.operators.cleaning import PAIR_KEY
from shelfrank.operators.ranking import Order, add_row_numbers

TEST_SHARE = 0.2
SEED = 42

# Id multipliers used to assign buckets in the stable holdout.
_ID_FACTORS = {"user_id": 1_000_003, "book_id": 7_919}


def _to_fraction(test_share: float) -> Fraction:
    if not 0 <= test_share <= 1:
        raise ValueError(f"The test share must be from 0 to 1, not {test_share}")
    return Fraction(str(test_share))


def _split_label(is_test: Column) -> Column:
    return F.when(is_test, "test").otherwise("train")


def _hold_out_last(pairs: DataFrame, order_by: Order, test_share: float) -> DataFrame:
    test_fraction = _to_fraction(test_share)
    numbered, row_count = add_row_numbers(pairs, order_by)
    is_test = F.col("position") > row_count - math.ceil(row_count * test_fraction)
    return numbered.withColumn("split", _split_label(is_test)).drop("position")


def random_split(
    pairs: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Hold out exactly ``test_share`` of the pairs, rounded up, chosen by a seeded hash of the ids."""
    return _hold_out_last(
        pairs, [F.xxhash64(F.lit(seed), *PAIR_KEY), *PAIR_KEY], test_share
    )


def temporal_split(
    pairs: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Hold out the latest pairs by ``rated_at`` (nulls last); split randomly if that column is missing."""
    if "rated_at" not in pairs.columns:
        return random_split(pairs, test_share, seed)
    rated_at_micros = F.coalesce(F.unix_micros("rated_at"), F.lit(2**63 - 1))
    return _hold_out_last(pairs, [rated_at_micros, *PAIR_KEY], test_share)


def stable_split(
    pairs: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Hold out approximately ``test_share``, rounded to a whole percent, by bucketing on the ids.

    No shuffle is needed, and a pair's assignment does not depend on the other rows.
    """
    train_percent = 100 - round(100 * _to_fraction(test_share))
    return pairs.withColumn(
        "split", _split_label(_percent_bucket(pairs, seed) >= train_percent)
    )


def fold_split(
    pairs: DataFrame, fold: int, num_folds: int, seed: int = SEED
) -> DataFrame:
    """Hold out one cross-validation fold (0-based). The last fold is the test set of ``stable_split``."""
    return pairs.withColumn(
        "split",
        _split_label(F.floor(_percent_bucket(pairs, seed) * num_folds / 100) == fold),
    )


def _percent_bucket(pairs: DataFrame, seed: int) -> Column:
    hash_value = F.lit(seed % 100)
    for name, factor in _ID_FACTORS.items():
        is_integral = isinstance(pairs.schema[name].dataType, IntegralType)
        # Apply the modulo before multiplying to avoid 64-bit overflow.
        hash_value += (
            F.pmod(name if is_integral else F.xxhash64(name), F.lit(100)) * factor
        )
    return hash_value % 100


def get_train_test(split_pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the train and test sets of a split."""
    train, test = (
        split_pairs.filter(f"split = '{label}'") for label in ("train", "test")
    )
    return train.select(*PAIR_KEY, "rating"), test.select(*PAIR_KEY, "rating")
