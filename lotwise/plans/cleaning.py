"""Cleaning pipeline from the acquired table to the feature-ready table, with reports on dropped rows and columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, size, when

from lotwise.functions.labels import first_matching_label, recode
from lotwise.functions.numeric import truncate_double
from lotwise.operators import missing
from lotwise.operators.rules import (
    failed_rules,
    build_funnel_report,
    deduplicate_with_count,
    passes_all,
    cumulative_pass_counts,
)
from lotwise.plans import domain
from lotwise.plans.acquisition import acquired_table, read_sales_with_parcels
from lotwise.plans.domain import (
    ERROR,
    PARCEL_ID,
    SALE_DATE,
    COLUMN_RENAMES,
    is_identifier,
)
from lotwise.plans.extracts import load_extracts
from lotwise.plans.features import with_features, with_short_names
from lotwise.sources.formats import CSV
from lotwise.sources.schemas import ACQUIRED_SCHEMA, EXTRACT_LINES, PROPERTIES
from lotwise.sources.scratch import materialize, materialized, releasing_scratch
from lotwise.sources.store import OutputFolder
from lotwise.sources.tables import read_table

MIN_NON_NULL_FRACTION = 0.75

_DEDUP_COLUMNS = [
    COLUMN_RENAMES.get(name, name)
    for name in ACQUIRED_SCHEMA.names
    if not is_identifier(name)
]
_FEATURE_SOURCE_COLUMNS = [
    name
    for name in _DEDUP_COLUMNS
    if name in (*domain.CLEANED_COLUMNS, "fips", "pool_10", "year_built")
]


def clean(
    acquired: DataFrame, required_share: float = MIN_NON_NULL_FRACTION
) -> DataFrame:
    """Deduplicate, drop incomplete rows and outliers, and derive features. Returns one row per remaining sale.

    A row is incomplete if it has a null in a column that is non-null in at least `required_share` of the
    deduplicated rows.
    """
    return _clean_finite(missing.non_finite_to_null(acquired), required_share)


def cleaned_table(
    spark: SparkSession,
    data_dir: str,
    stage_dir: str | None = None,
    required_share: float = MIN_NON_NULL_FRACTION,
    refresh: bool = False,
) -> DataFrame:
    """Return the cleaned table used by downstream analyses.

    If `stage_dir` is given, the acquired and cleaned tables are staged there as Parquet. A fully written staged table
    is reused instead of recomputed, unless `refresh` is set.
    """
    if stage_dir is None:
        return _clean_finite(
            acquired_table(spark, data_dir, keep_infinities=False), required_share
        )
    staging = OutputFolder(spark, stage_dir)

    def build_cleaned() -> DataFrame:
        staged_acquired = staging.table("acquired", ACQUIRED_SCHEMA)
        return clean(
            staged_acquired.read_or_build(
                lambda: acquired_table(spark, data_dir), refresh
            ),
            required_share,
        )

    table_name = (
        "cleaned"
        if required_share == MIN_NON_NULL_FRACTION
        else f"cleaned_at_{required_share}"
    )
    with releasing_scratch():
        return staging.table(table_name).read_or_build(build_cleaned, refresh)


def outlier_rules() -> dict[str, Column]:
    """Return the conditions a non-outlier sale must meet, on `with_short_names` columns. A null fails its rule."""
    return {
        "zip": col("zip") <= 99_950,
        "bath": (col("bath") != 0) & (col("bath") < 7),
        "beds": (col("beds") != 0) & (col("beds") < 7),
        "sqft": col("sqft").between(300, 6_000),
        "logerror": F.abs(ERROR) < domain.MAX_ABS_LOG_ERROR,
        "unit": ~col("unit").isin(2, 3),
    }


@releasing_scratch()
def clean_properties(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stage_dir: str | None = None,
    required_share: float = MIN_NON_NULL_FRACTION,
) -> DataFrame:
    """Run the main job: clean the source tables and save the result as CSV, overwriting any existing output.

    Rows must be non-null in every column whose non-null fraction is at least `required_share`.
    """
    cleaned = cleaned_table(spark, data_dir, stage_dir, required_share)
    return OutputFolder(spark, output_dir).save("clean_properties", cleaned, CSV)


@releasing_scratch()
def clean_from_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the main job on saved extracts instead of the source tables, quarantining malformed lines."""
    outputs = OutputFolder(spark, output_dir)
    extracts = load_extracts(read_table(spark, data_dir, EXTRACT_LINES), outputs)
    return outputs.save("clean_properties", clean(extracts.drop("line_id")), CSV)


def clean_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each cleaning stage. A dropped row is attributed to the first stage it fails."""
    rules = outlier_rules()
    acquired = acquired_table(spark, data_dir, keep_infinities=False)
    deduped = materialize(_deduplicate_rows(acquired).select("copies", "gaps", *rules))
    filters = {
        "complete": missing.is_complete(deduped, "gaps", MIN_NON_NULL_FRACTION),
        "zip": rules["zip"],
        "rooms": rules["bath"] & rules["beds"],
        **{name: rules[name] for name in ("sqft", "logerror", "unit")},
    }
    return build_funnel_report(
        deduped,
        {
            "acquired": F.sum("copies"),
            "merged": count("*"),
            **cumulative_pass_counts(filters),
        },
    )


def column_drop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each acquired column is zero-filled, kept, or dropped as all-null, an identifier or too sparse."""
    column_stats = missing.column_info(acquired_table(spark, data_dir)).withColumns(
        {
            "new_name": coalesce(recode("name", COLUMN_RENAMES), "name"),
            "null_share": col("pct_rows_missing"),
        }
    )
    decision = first_matching_label(
        [
            (col("new_name").isin(*domain.ZERO_FILL_COLUMNS), "filled"),
            (col("n_filled") == 0, "empty"),
            (
                col("name").isin(*filter(is_identifier, ACQUIRED_SCHEMA.names)),
                "identifier",
            ),
            (col("null_share") > 1 - MIN_NON_NULL_FRACTION, "sparse"),
        ]
    )
    return column_stats.select(
        "name", "new_name", "null_share", decision.otherwise("kept").alias("decision")
    )


def tidy_acquired_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the acquired table for exploration without dropping rows.

    Drops all-null columns and identifiers other than the parcel ID, applies short names and zero-fills null amenities.
    """
    acquired = acquired_table(spark, data_dir, keep_infinities=False)
    attributes = acquired.drop(
        *[
            name
            for name in acquired.columns
            if is_identifier(name) and name != PARCEL_ID
        ]
    )
    return missing.drop_empty_columns(materialize(with_short_names(attributes)))


def drop_sparse_and_save(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    column_share: float = MIN_NON_NULL_FRACTION,
    row_share: float = MIN_NON_NULL_FRACTION,
) -> DataFrame:
    """Drop sparse columns and then sparse rows from the acquired table, and save the result as CSV.

    The saved schema depends on the data, so this returns each retained row's non-null count and null column names.
    """
    with materialized(acquired_table(spark, data_dir)) as acquired:
        dense = missing.drop_sparse_columns(acquired, column_share)
        filtered = missing.drop_sparse_rows(dense, row_share)
        n_columns = len(dense.columns)
        OutputFolder(spark, output_dir).save("acquired_reduced", filtered, CSV)
        row_summary = filtered.select(
            PARCEL_ID,
            SALE_DATE,
            lit(n_columns).alias("width"),
            (n_columns - missing.null_count(dense.columns)).alias("n_filled"),
            missing.null_column_names(dense.columns).alias("missing_columns"),
        )
        return materialize(row_summary)


def merge_identical_parcels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate parcels on their non-identifier columns, save the result and return each group's size."""
    properties = missing.nan_to_null(read_table(spark, data_dir, PROPERTIES))
    dedup_columns = [name for name in properties.columns if not is_identifier(name)]
    deduped = deduplicate_with_count(
        properties, dedup_columns, PARCEL_ID, count="n_parcels"
    )
    return (
        OutputFolder(spark, output_dir)
        .save("merged_parcels", deduped)
        .select(PARCEL_ID, "n_parcels")
    )


def outlier_rule_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the sales that fail any outlier rule, each with its list of failed rules.

    All validated sales are saved in a single pass, partitioned into `outcome=quarantined` and `outcome=passed`.
    """
    rules = outlier_rules()
    sales = read_sales_with_parcels(
        spark,
        data_dir,
        [name for name, short_name in COLUMN_RENAMES.items() if short_name in rules],
    )
    sales = with_short_names(missing.non_finite_to_null(sales))
    validated = sales.select(
        PARCEL_ID, SALE_DATE, ERROR, failed_rules(rules).alias("broken_rules")
    )
    labelled = validated.withColumn(
        "outcome", when(size("broken_rules") > 0, "quarantined").otherwise("passed")
    )
    saved = OutputFolder(spark, output_dir).save(
        "checked_sales", labelled, partition_by=["outcome"]
    )
    return saved.where(col("outcome") == "quarantined").drop("outcome")


def _clean_finite(acquired: DataFrame, required_share: float) -> DataFrame:
    # Null fractions include outliers, so flag them here and filter only after the fractions are computed.
    is_inlier = passes_all(outlier_rules()).alias("is_ordinary")
    deduped = materialize(
        _deduplicate_rows(acquired).select(
            PARCEL_ID, *_FEATURE_SOURCE_COLUMNS, "gaps", is_inlier
        )
    )
    valid = deduped.where(
        missing.is_complete(deduped, "gaps", required_share) & col("is_ordinary")
    )
    truncated = valid.withColumns(
        {name: truncate_double(name) for name in ("fips", "city_id")}
    )
    return with_features(truncated).select(*domain.CLEANED_COLUMNS)


def _deduplicate_rows(acquired: DataFrame) -> DataFrame:
    """Deduplicate rows, adding each group's row count (`copies`) and null bitmask (`gaps`)."""
    deduped = deduplicate_with_count(
        with_short_names(acquired), _DEDUP_COLUMNS, PARCEL_ID, count="copies"
    )
    return deduped.withColumn("gaps", missing.null_bitmask(_DEDUP_COLUMNS))
