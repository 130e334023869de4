"""Deduplication and named row-level rules for filtering rows, listing failures and counting passes."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, get, lit, posexplode, when

from lotwise.functions.labels import all_matching_labels


def deduplicate_with_count(
    df: DataFrame, subset: Sequence[str], key: str, count: str
) -> DataFrame:
    """Deduplicate on `subset`, treating nulls as equal, and return each group's minimum `key` and row `count`.

    Partial aggregation combines duplicates before the shuffle, so heavily duplicated rows do not cause skew.
    """
    deduplicated = df.groupBy(*subset).agg(
        F.min(key).alias(key), F.count("*").alias(count)
    )
    return deduplicated.select(key, count, *subset)


def passes_all(rules: Mapping[str, Column]) -> Column:
    """Return a predicate that matches rows for which every rule is true."""
    return reduce(and_, rules.values())


def failed_rules(rules: Mapping[str, Column]) -> Column:
    """Return the names of the rules that evaluate to false or null for each row, in rule order."""
    return all_matching_labels(
        {name: ~rule.eqNullSafe(True) for name, rule in rules.items()}
    )


def cumulative_pass_counts(rules: Mapping[str, Column]) -> dict[str, Column]:
    """Return an aggregate per rule that counts the rows passing that rule and all preceding rules."""
    return {
        name: F.count(when(passed, 1))
        for name, passed in zip(rules, accumulate(rules.values(), and_))
    }


def build_funnel_report(df: DataFrame, stages: Mapping[str, Column]) -> DataFrame:
    """Count each stage's rows in a single pass, returning `position`, `stage`, `rows_left` and `rows_removed`."""
    counts = df.agg(
        array(*[coalesce(count, lit(0)) for count in stages.values()]).alias("_counts")
    )
    stage_index = col("_place")
    return counts.select(
        "_counts", posexplode("_counts").alias("_place", "rows_left")
    ).select(
        (stage_index + 1).alias("position"),
        lit(list(stages))[stage_index].alias("stage"),
        "rows_left",
        coalesce(get("_counts", stage_index - 1) - col("rows_left"), lit(0)).alias(
            "rows_removed"
        ),
    )
