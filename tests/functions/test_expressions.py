"""Edge-case tests for column expressions."""

import math

import pytest
from pyspark.sql.functions import col, expr, lit

from lotwise.functions import aggregates, bins, labels, numeric, probability
from lotwise.functions.columns import quoted, string_array
from lotwise.sources.tables import literal_table
from tests.support import brute_force

NAN, INF = math.nan, math.inf


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, inputs, schema="x double"):
        rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
        return [
            row[0]
            for row in literal_table(spark, rows, schema).select(expression).collect()
        ]

    return evaluate_expression


def test_is_finite(evaluate):
    assert evaluate(numeric.is_finite("x"), [0.0, 1e308, NAN, INF, -INF, None]) == [
        True,
        True,
        *[False] * 3,
        None,
    ]
    assert evaluate(numeric.is_finite("x"), [-(2**63)], "x long") == [True]


def test_truncate_rounds_toward_zero_without_overflow(evaluate):
    values = [2.5, -2.7, 32_767.9, 32_768.0, 2.0**63, -1e300, NAN, INF]
    assert evaluate(numeric.truncate_to_integer("x"), values) == [
        2,
        -2,
        32_767,
        32_768,
        *[None] * 4,
    ]
    assert evaluate(numeric.truncate_to_integer("x", "smallint"), values) == [
        2,
        -2,
        32_767,
        *[None] * 5,
    ]
    assert evaluate(numeric.truncate_double("x"), [2.5, -2.7, 1e300]) == [2, -2, 1e300]
    assert evaluate(numeric.floor_double("x"), [2.5, -1e-20, 1e300, -INF]) == [
        2,
        -1,
        1e300,
        -INF,
    ]


def test_rounded_ratio_rounds_half_to_even(evaluate):
    pairs = [(1, 8), (3, 8), (23, 40), (2, 3), (3, 0), (None, 1)]
    ratios = evaluate(numeric.rounded_ratio("a", "b"), pairs, "a short, b short")
    assert ratios == [0.12, 0.38, 0.58, 0.67, None, None]


def test_intervals_are_left_open_and_right_closed(evaluate):
    actual = evaluate(
        bins.interval_label("x", [0, 20, 130]),
        [0.0, 20.0, 20.5, 130.0, 131.0, NAN, None],
    )
    assert actual == [None, "(0, 20]", "(20, 130]", "(20, 130]", None, None, None]


def test_last_bin_includes_maximum(evaluate):
    assert evaluate(
        bins.bin_index("x", lit(0.0), lit(10.0), 2), [0.0, 4.999, 5.0, 10.0]
    ) == [0, 0, 1, 1]


def test_parse_digits_accepts_only_ascii_digits(evaluate):
    texts = ["0100", "", " 1", "1\n", "+1", "1.0", "010D", "٤٢", "9" * 20, None]
    assert evaluate(labels.parse_digits("x"), texts, "x string") == [100, *[None] * 9]


def test_labels(evaluate):
    x = col("x")
    assert evaluate(
        labels.first_matching_label([(x > 1, "a"), (x > 0, "b")]), [2.0, 1.0, 0.0]
    ) == ["a", "b", None]
    assert evaluate(
        labels.all_matching_labels({"a": x > 1, "b": x > 0}), [2.0, 1.0, None]
    ) == [["a", "b"], ["b"], []]
    assert evaluate(labels.recode("x", {1: "one"}), [1.0, 2.0, None]) == [
        "one",
        None,
        None,
    ]
    assert evaluate(labels.indicator("x", 1), [1.0, 2.0, None]) == [1, 0, 0]


def test_identifiers_and_string_literals_are_escaped(evaluate):
    texts = ["it's", "back\\slash", "`tick`"]
    assert evaluate(string_array(texts), [0.0]) == [texts]
    assert evaluate(expr(quoted("a `b")), [1.0], "`a ``b` double") == [1.0]


def test_constant_column_has_zero_variance_across_partitions(spark):
    df = spark.range(1_003, numPartitions=7).select(lit(0.1).alias("x"))
    stats_df = df.agg(
        aggregates.mean("x"),
        aggregates.sample_stddev("x"),
        aggregates.population_variance("x"),
    )
    assert tuple(stats_df.first()) == (0.1, 0.0, 0.0)
    assert df.limit(1).agg(aggregates.sample_stddev("x")).first()[0] is None


def test_t_test_p_value_matches_reference(evaluate):
    cases = [(0.0, 5), (0.3, 1), (-2.1, 3), (1.96, 60_000), (7.0, 12)]
    actual = evaluate(
        probability.t_test_p_value(col("t"), col("n")), cases, "t double, n long"
    )
    assert actual == pytest.approx(
        [brute_force.two_sided_t_p_value(*case) for case in cases], abs=1e-8
    )


def test_t_test_p_value_handles_extreme_and_null_inputs(evaluate):
    cases = [(1.5, 10**13), (1e200, 4), (None, 4), (1.0, None)]
    actual = evaluate(
        probability.t_test_p_value(col("t"), col("n")), cases, "t double, n long"
    )
    assert actual == [
        pytest.approx(math.erfc(1.5 / math.sqrt(2)), abs=1e-7),
        0.0,
        None,
        None,
    ]


@pytest.mark.parametrize("degrees", [10**6, 10**8, 10**10, 10**13])
def test_t_test_p_value_is_accurate_for_large_degrees_of_freedom(evaluate, degrees):
    def asymptotic_p_value(t):
        return math.erfc(t / math.sqrt(2)) + math.exp(-t * t / 2) * (t**3 + t) / (
            2 * degrees * math.sqrt(math.tau)
        )

    t_statistics = [0.01, 1.0, 1.96, 3.0, 5.0]
    actual = evaluate(probability.t_test_p_value(col("x"), lit(degrees)), t_statistics)
    assert actual == pytest.approx(
        [asymptotic_p_value(t) for t in t_statistics],
        rel=0,
        abs=1e-11 if degrees < 10**8 else 1e-12,
    )


def test_t_critical_values(evaluate):
    actual = evaluate(
        probability.t_critical(col("x")), [1.0, 3.0, 30.0, 1e12, 0.0, None]
    )
    assert actual[:4] == pytest.approx(
        [12.706205, 3.182446, 2.042272, 1.959964]
    ) and actual[4:] == [None, None]


def test_binomial_and_beta_distributions(evaluate):
    actual = evaluate(probability.binomial_cdf(col("x"), lit(3), 0.1), [0.0, 1.0, 3.0])
    assert actual == pytest.approx([0.729, 0.972, 1])
    actual = evaluate(probability.beta_quantile(0.25, col("x"), lit(1)), [1.0, 2.0])
    assert actual == pytest.approx([0.25, 0.5], abs=1e-6)


def test_f_test_and_correlation_p_values(evaluate):
    assert evaluate(
        probability.f_test_p_value(col("x"), lit(2), lit(6)), [21.0]
    ) == pytest.approx([1 / 512])
    cases = [(math.sqrt(0.6), 5), (-1.0, 3), (0.0, 9), (1.0, 2), (None, 9)]
    actual = evaluate(
        probability.correlation_p_value(col("r"), col("n")), cases, "r double, n long"
    )
    assert actual == [pytest.approx(0.124027, abs=1e-6), 0.0, 1.0, None, None]
