"""Hot key detection and salting to distribute skewed data across tasks."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    log2,
    pmod,
    sequence,
    spark_partition_id,
)
from pyspark.sql.types import AtomicType

from lotwise.functions.columns import columns_of_type, quoted
from lotwise.session import shuffle_partitions

SALT_COLUMN = "_salt"

# A key is hot if it has at least HOT_KEY_ROWS rows. Only the largest max(MAX_HOT_KEYS, shuffle partitions) hot keys
# are salted. The rest have fewer rows than an average partition and are shuffled as usual.
HOT_KEY_ROWS = 20_000
MAX_HOT_KEYS = 1_000

# Fewer salt values than this would be distributed unevenly across partitions.
_MIN_SALTS = 64


class HotKeys:
    """Detect and salt the hot keys in `counts`, which has one row per key with its row count in `rows_column`.

    Adaptive query execution also splits skewed joins, but it relies on compressed size, which underestimates
    heavily duplicated data, and it does not handle skew in window functions.
    """

    def __init__(self, counts: DataFrame, key: Sequence[str], rows_column: str):
        dtypes = dict(counts.dtypes)
        self._hash = "xxhash64({})".format(
            ", ".join(f"try_cast({quoted(name)} AS {dtypes[name]})" for name in key)
        )
        self._spark = counts.sparkSession
        n_partitions = shuffle_partitions(self._spark)
        n_rows = col(rows_column)
        # Each salt value replicates the key's lookup row, so the salt count only doubles when the row count does.
        uncapped_salts = _MIN_SALTS * F.pow(lit(2), floor(log2(n_rows / HOT_KEY_ROWS)))
        n_salts = least(uncapped_salts, lit(max(n_partitions, _MIN_SALTS))).cast("int")
        hot_keys = (
            counts.where(n_rows >= HOT_KEY_ROWS)
            .orderBy(n_rows.desc())
            .limit(max(MAX_HOT_KEYS, n_partitions))
        )
        hot_keys = hot_keys.withColumns(
            {"_hash": expr(self._hash), "_salts": n_salts}
        ).drop(rows_column)
        self._rows = hot_keys.collect()
        self._schema = hot_keys.schema

    @classmethod
    def of(
        cls, df: DataFrame, key: Sequence[str], extra: Sequence[Column] = ()
    ) -> "HotKeys":
        """Find the hot keys of `df` and compute the `extra` aggregates in one pass with partial aggregation."""
        return cls(
            df.groupBy(*key).agg(count("*").alias("_rows"), *extra), key, "_rows"
        )

    def __len__(self) -> int:
        return len(self._rows)

    def table(self) -> DataFrame:
        """Return the hot keys and their extra columns with a broadcast hint, which is safe as their count is capped."""
        return broadcast(
            self._spark.createDataFrame(self._rows, self._schema).drop(
                "_hash", "_salts"
            )
        )

    def spread(self, df: DataFrame) -> DataFrame:
        """Add `SALT_COLUMN` to distribute hot keys across shuffle partitions. Larger keys get more salt values."""
        # The hash separates distinct rows, and the input partition ID separates exact duplicates. Neither depends on
        # row order, so a retried task assigns the same salts as the failed attempt.
        row_hash = F.hash(*map(quoted, columns_of_type(df, AtomicType))).cast("bigint")
        return df.withColumn(
            SALT_COLUMN, pmod(row_hash + spark_partition_id(), self._salts())
        )

    def repeat(self, lookup: DataFrame) -> DataFrame:
        """Replicate each hot key's lookup row once per `SALT_COLUMN` value; other rows appear once."""
        return lookup.withColumn(
            SALT_COLUMN, explode(sequence(lit(0), self._salts() - 1))
        )

    def _salts(self) -> Column:
        tiers = defaultdict(list)
        for row in self._rows:
            tiers[row["_salts"]].append(f"{row['_hash']}L")
        cases = [
            f"WHEN {self._hash} IN ({', '.join(hashes)}) THEN {n_salts}"
            for n_salts, hashes in tiers.items()
        ]
        return expr(f"CASE {' '.join(cases)} ELSE 1 END")
