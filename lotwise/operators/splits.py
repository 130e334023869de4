"""Deterministic train, validation and test splits based on row keys and a seed, independent of physical layout."""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, md5, shiftright, struct, xxhash64

from lotwise.functions.labels import first_matching_label

SPLIT_COLUMN = "split"
TRAIN, VALIDATE, TEST = SPLITS = ("train", "validate", "test")

_BUCKET_BITS = 16


@dataclass(frozen=True)
class SplitPlan:
    """The train and validation fractions and the seed for hashing keys. The remainder is the test set."""

    train: float
    validate: float
    seed: int

    def __post_init__(self) -> None:
        if min(self.shares) < 0:
            raise ValueError(
                f"Shares must not be negative or add up to over 1: {self.train}, {self.validate}"
            )

    @property
    def shares(self) -> tuple[Fraction, Fraction, Fraction]:
        """The train, validation and test fractions, parsed as exact decimals to avoid floating-point error."""
        train = Fraction(str(self.train))
        validate = Fraction(str(self.validate))
        return train, validate, 1 - train - validate

    def sizes(self, n_rows: int) -> tuple[int, int, int]:
        """Return exact split sizes, rounding up the test size first and then the validation size of the remainder."""
        train, validate, test = self.shares
        n_test = math.ceil(n_rows * test)
        n_validate = (
            math.ceil((n_rows - n_test) * validate / (train + validate))
            if validate
            else 0
        )
        return n_rows - n_test - n_validate, n_validate, n_test


def is_train() -> Column:
    """Return a predicate that matches rows in the train split."""
    return col(SPLIT_COLUMN) == TRAIN


def with_split(df: DataFrame, key: str, plan: SplitPlan) -> DataFrame:
    """Add `split` without a shuffle, interpreting the first 32 bits of the MD5 of '<seed>:<key>' as a fraction.

    Rows with the same key get the same split, which stays stable as the table grows. Split sizes are approximate.
    """
    digest = md5(concat_ws(":", lit(str(plan.seed)), col(key).cast("string")))
    train, validate, _ = plan.shares

    def is_below(threshold: Fraction) -> Column:
        # Hex digits sort in numeric order, so the digest can be compared as a string.
        return (
            digest < f"{math.ceil(threshold * 2**32):08x}"
            if threshold < 1
            else lit(True)
        )

    split = first_matching_label(
        [(is_below(train), TRAIN), (is_below(train + validate), VALIDATE)]
    )
    return df.withColumn(SPLIT_COLUMN, split.otherwise(TEST))


def with_exact_split(df: DataFrame, key: str, plan: SplitPlan) -> DataFrame:
    """Add `split` with the exact sizes from `plan.sizes`. The key must be unique and non-null.

    Equivalent to sorting by a seeded hash of the key and splitting at two boundaries. The boundary rows are found
    by counting hashes in 65,536 buckets and sorting only two buckets, so the table itself is never shuffled.
    """
    # Hash twice so that nearby seeds do not produce correlated orderings.
    key_hash = xxhash64(xxhash64(lit(plan.seed).cast("bigint"), key))
    sort_keys = df.select(
        shiftright(key_hash, 64 - _BUCKET_BITS).alias("bucket"),
        struct(key_hash, key).alias("ticket"),
    )
    counts = sort_keys.groupBy("bucket").count().toArrow().sort_by("bucket")
    buckets = counts["bucket"].to_numpy()
    offsets = np.cumsum([0, *counts["count"].to_numpy()])
    n_train, n_validate, _ = plan.sizes(int(offsets[-1]))

    def is_in_first_n(n_rows: int) -> Column:
        if n_rows == 0:
            return lit(False)
        index = np.searchsorted(offsets, n_rows) - 1
        row_number = F.row_number().over(Window.partitionBy("bucket").orderBy("ticket"))
        ranked = sort_keys.where(col("bucket") == int(buckets[index])).withColumn(
            "place", row_number
        )
        boundary_hash, boundary_key = (
            ranked.where(col("place") == int(n_rows - offsets[index]))
            .collect()[0]
            .ticket
        )
        return (key_hash < boundary_hash) | (
            (key_hash == boundary_hash) & (col(key) <= boundary_key)
        )

    split = first_matching_label(
        [
            (is_in_first_n(n_train), TRAIN),
            (is_in_first_n(n_train + n_validate), VALIDATE),
        ]
    )
    return df.withColumn(SPLIT_COLUMN, split.otherwise(TEST))
