"""Document quality filters with thresholds calibrated to bound the false rejection rate.

All rule thresholds tighten together over a fixed grid of strictness levels. Each level is validated on labelled
documents, as in Angelopoulos et al., "Learn then Test" (2021): an exact binomial test must show that the level rejects
at most a given fraction of the good documents. A stricter level rejects everything a looser one does, so testing the
levels in sequence needs no multiple-testing correction. Testing several strata does, and uses the Bonferroni
correction. Everything here runs as Spark SQL.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    flatten,
    get,
    inline,
    length,
    lit,
    rank,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from lotwise.functions.probability import binomial_cdf
from lotwise.llm.frames import to_working_frame, restore_columns
from lotwise.llm.text import WORD_PATTERN, let, text_or_empty, split_words
from lotwise.operators.joins import lookup_join
from lotwise.sources.scratch import materialize, materialized

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
STRICTNESS_LEVELS = 40

_SYMBOL_PATTERN = "[#*$%&|<>]"
_REPEAT_NGRAM_SIZE = 3


@dataclass(frozen=True)
class Rule:
    """Rejects a document whose `signal` / `per` ratio crosses a threshold between `loosest` and `strictest`."""

    name: str
    signal: str
    per: str
    loosest: float
    strictest: float

    def cutoff(self, level: Column) -> Column:
        """Return the threshold for a level from 1 to `STRICTNESS_LEVELS`. Thresholds are spaced geometrically."""
        return self.loosest * F.pow(
            lit(self.strictest / self.loosest), (level - 1) / (STRICTNESS_LEVELS - 1)
        )

    def rejects(self, level: Column) -> Column:
        """Return whether the rule rejects a document at `level`. Always false at level 0 or for an undefined ratio."""
        ratio = try_divide(self.signal, self.per)
        threshold = self.cutoff(level)
        violates_threshold = (
            ratio > threshold if self.strictest < self.loosest else ratio < threshold
        )
        return coalesce((level > 0) & violates_threshold, lit(False))


RULES = (
    Rule("symbols", "n_symbols", "n_words", loosest=1.0, strictest=0.02),
    Rule("long_words", "word_chars", "n_words", loosest=20.0, strictest=8.0),
    Rule("short_words", "word_chars", "n_words", loosest=1.5, strictest=3.5),
    Rule("repeated_lines", "n_dup_lines", "n_lines", loosest=0.9, strictest=0.25),
    Rule("repeated_phrases", "n_repeat_words", "n_words", loosest=0.9, strictest=0.25),
)


def with_signals(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the quality signals used by the rules, computed without truncating the text. Null or empty text gets zeros.

    `word_chars` counts the code points in words, `n_lines` the lines containing a word, `n_dup_lines` those lines that
    duplicate an earlier one, and `n_repeat_words` the words covered by any trigram that occurs more than once.
    """
    text = col("text")

    def compute_signals(tokens: Column, lines: Column) -> Column:
        counts = (
            size(tokens),
            length(array_join(tokens, "")),
            regexp_count(text, lit(_SYMBOL_PATTERN)),
            size(lines),
            size(lines) - size(array_distinct(lines)),
            when(
                size(tokens) > _REPEAT_NGRAM_SIZE, _count_repeated_words(tokens)
            ).otherwise(0),
        )
        return struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(SIGNALS, counts, strict=True)
            )
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    signals = let(
        split_words(text),
        lambda tokens: let(
            non_blank_lines, lambda lines: compute_signals(tokens, lines)
        ),
    )
    signals_df = to_working_frame(docs, text=text_or_empty(text_column)).select(
        "*", inline(array(signals))
    )
    return restore_columns(signals_df, docs, *SIGNALS)


def evaluate_quality(
    signals_df: DataFrame,
    labels: DataFrame,
    stratum_column: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    rules: Sequence[Rule] = RULES,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    id_column: str = "doc_id",
    label_column: str = "quality",
) -> DataFrame:
    """Add `base_failed`, `strictness`, `broken_rules` and `kept` to the result of `with_signals`.

    Regardless of the labels, a document fails the base rules if it has fewer than `min_words` words or more than
    `max_repeat_percent` of them are repeated. The rest are checked against `rules` at the level that `calibrate`
    selects for their stratum. `labels` marks a random holdout of the documents as good (1) or bad (0).

    Null is treated as its own stratum. Labels with a null id or value are ignored, a document with conflicting labels
    counts as good, and rows with the same id count once during calibration. A ratio equal to its threshold passes.
    Without labels, only the base rules apply.
    Empty input returns no rows. Added columns overwrite input columns of the same name; all others pass through.
    """
    df = to_working_frame(
        signals_df,
        id=id_column,
        stratum=stratum_column,
        **{name: name for name in SIGNALS}
    )
    too_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    df = materialize(
        df.withColumn("base_failed", (col("n_words") < min_words) | too_repetitive),
        bulky=True,
    )

    valid_labels = labels.select(
        col(id_column).alias("id"), col(label_column).cast("boolean").alias("good")
    ).dropna()
    candidates = (
        df.where(~col("base_failed"))
        .groupBy("id", "stratum")
        .agg(F.min(_count_passed_levels(rules)).alias("passed"))
    )
    holdout = candidates.join(
        valid_labels.groupBy("id").agg(F.max("good").alias("good")), "id", "left"
    )
    levels = calibrate(holdout, max_false_rejection, confidence).select(
        "stratum", "strictness"
    )

    strictness = coalesce("strictness", lit(0))
    failed_rules = array_compact(
        array(*(when(rule.rejects(strictness), rule.name) for rule in rules))
    )
    is_accepted = ~col("base_failed") & (size(failed_rules) == 0)
    joined = lookup_join(df, levels, ["stratum"], "left", match_nulls=True)
    return restore_columns(
        joined,
        signals_df,
        "base_failed",
        strictness=strictness,
        broken_rules=failed_rules,
        kept=is_accepted,
    )


def calibrate(
    holdout: DataFrame, max_false_rejection: float = 0.05, confidence: float = 0.95
) -> DataFrame:
    """Return the `strictness` for each stratum, with the supporting `n_good`, `good_rejected` and `p_value`.

    `holdout` has one row per document: its `stratum`, the number of levels it `passed`, and whether it is `good` (null
    if unlabelled). With probability `confidence`, the selected levels reject at most `max_false_rejection` of the good
    documents in all strata simultaneously. Strata with too few good documents to pass any test are `pooled`, and the
    guarantee then applies to the pool. Levels that pass the test are ranked by bad documents rejected minus good
    documents rejected, and ties are broken by taking the median level. Level 0 rejects nothing and needs no test.
    """
    count_exprs = [count_if("good").alias("good"), count_if(~col("good")).alias("bad")]
    with materialized(
        holdout.groupBy("stratum", "passed").agg(*count_exprs)
    ) as label_counts:
        strata = label_counts.groupBy("stratum").agg(F.sum("good").alias("n_good"))
        alpha = (1 - confidence) / max(strata.count(), 1)
        needs_pooling = F.pow(lit(1 - max_false_rejection), "n_good") > alpha
        test_group = struct(
            needs_pooling.alias("pooled"),
            when(~needs_pooling, col("stratum")).alias("stratum"),
        )
        test_groups = strata.select("stratum", test_group.alias("unit"))
        alpha = (1 - confidence) / max(test_groups.select("unit").distinct().count(), 1)

        level = col("strictness")
        level_grid = lookup_join(
            label_counts, test_groups, ["stratum"], match_nulls=True
        )
        level_grid = level_grid.withColumn(
            "strictness", explode(sequence(lit(0), lit(STRICTNESS_LEVELS)))
        )
        rejected = (level > col("passed")).cast("long")
        level_stats = level_grid.groupBy("unit", "strictness").agg(
            F.sum("good").alias("n_good"),
            F.sum(rejected * col("good")).alias("good_rejected"),
            F.sum(rejected * (col("bad") - col("good"))).alias("gain"),
        )
        level_stats = level_stats.withColumn(
            "p_value",
            binomial_cdf(col("good_rejected"), col("n_good"), max_false_rejection),
        )
        valid_levels = level_stats.where((level == 0) | (col("p_value") <= alpha))
        ranked = valid_levels.withColumn(
            "rank", rank().over(Window.partitionBy("unit").orderBy(desc("gain")))
        )
        tied_levels = array_sort(
            collect_list(struct("strictness", "n_good", "good_rejected", "p_value"))
        )
        median_level = get(tied_levels, ((size(tied_levels) - 1) / 2).cast("int"))
        selected_levels = (
            ranked.where(col("rank") == 1)
            .groupBy("unit")
            .agg(median_level.alias("choice"))
        )
        return materialize(
            test_groups.join(selected_levels, "unit").select(
                "stratum", "unit.pooled", "choice.*"
            )
        )


def _count_passed_levels(rules: Sequence[Rule]) -> Column:
    """Count the strictness levels at which a document passes every rule."""

    def passes_all_rules(level: Column) -> Column:
        return ~array_contains(array(*(rule.rejects(level) for rule in rules)), True)

    return size(F.filter(sequence(lit(1), lit(STRICTNESS_LEVELS)), passes_all_rules))


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting within each row to find duplicates without a shuffle.

    Integers sort much faster than strings, so the n-gram hashes are sorted first, with the position packed into the
    low 32 bits. Only n-grams that share a hash are then compared exactly.
    """
    offsets = range(_REPEAT_NGRAM_SIZE)

    def build_ngram_key(start: Column) -> Column:
        return (
            shiftleft(
                F.hash(*(tokens[start + offset] for offset in offsets)).cast("long"), 32
            )
            + start
        )

    def get_ngram(key: Column) -> Column:
        start = key.bitwiseAND(2**31 - 1)
        return struct(
            F.slice(tokens, start.cast("int") + 1, _REPEAT_NGRAM_SIZE).alias("words"),
            start.alias("start"),
        )

    keys = transform(
        sequence(lit(0), size(tokens) - _REPEAT_NGRAM_SIZE), build_ngram_key
    )
    candidates = transform(
        _find_duplicates(keys, lambda key: shiftright(key, 32)), get_ngram
    )
    starts = _find_duplicates(candidates, lambda ngram: ngram["words"])["start"]
    return size(
        array_distinct(
            flatten(
                transform(starts, lambda start: sequence(start, start + offsets[-1]))
            )
        )
    )


def _find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items whose `key` occurs more than once. `key` must be the leading part of the items' sort order."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(get(sorted_items, i - 1)))
            | (key(item) == key(get(sorted_items, i + 1))),
        )

    return let(sort_array(items), filter_adjacent_duplicates)
