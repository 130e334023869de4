"""Registry of jobs that can be run by name."""

from lotwise.plans import (
    acquisition,
    cleaning,
    clustering,
    customers,
    error_distribution,
    error_models,
    error_significance,
    extracts,
    features,
    landing,
    model_inputs,
    profiling,
    refresh,
    value_analysis,
    value_evaluation,
    value_models,
)
from lotwise.streaming import extracts as extract_streams
from lotwise.streaming import sales as sale_streams

_JOBS = (
    acquisition.acquire_properties,
    acquisition.cache_acquired_snapshot,
    acquisition.latest_sale_per_parcel,
    acquisition.last_2017_sale_per_parcel,
    acquisition.source_integrity_report,
    refresh.refresh_acquired_table,
    landing.land_acquired_table,
    landing.land_customers,
    extracts.load_snapshot_csv,
    extracts.load_extract_files,
    extracts.snapshot_rejected_lines,
    cleaning.clean_properties,
    cleaning.clean_from_snapshot,
    cleaning.clean_stage_counts,
    cleaning.column_drop_report,
    cleaning.tidy_acquired_columns,
    cleaning.drop_sparse_and_save,
    cleaning.merge_identical_parcels,
    cleaning.outlier_rule_rejects,
    features.derive_roll_features,
    features.bin_age_and_error,
    features.one_hot_text_columns,
    features.average_value_ranks,
    profiling.preview_first_parcels,
    profiling.table_info,
    profiling.null_report,
    profiling.describe_numeric_columns,
    profiling.value_counts_all_columns,
    profiling.zero_value_parcels,
    profiling.profile_acquired_properties,
    profiling.profile_cleaning_effect,
    profiling.acquired_error_histogram,
    profiling.approx_quantile_profile,
    profiling.approx_distinct_counts,
    profiling.approx_frequent_values,
    customers.profile_mall_customers,
    customers.iqr_age_outliers,
    customers.customer_indicator_table,
    customers.prepare_mall_customers,
    model_inputs.prepare_model_inputs,
    model_inputs.standardize_train_rows,
    model_inputs.standardize_by_county,
    model_inputs.split_exact_sizes,
    error_distribution.logerror_histogram,
    error_distribution.error_by_county,
    error_distribution.error_by_age_band,
    error_distribution.bootstrap_error_intervals,
    error_distribution.error_histogram_by_county,
    error_distribution.error_density_by_county,
    error_distribution.error_box_by_bath,
    error_distribution.zip_error_grid,
    error_significance.screen_error_drivers,
    error_significance.feature_decisions,
    error_significance.error_trend_lines,
    error_significance.error_trend_bands,
    error_significance.error_size_grid,
    error_significance.error_correlations_by_county,
    error_significance.county_error_anova,
    error_significance.zip_error_ttests,
    value_analysis.value_quantiles_by_city,
    value_analysis.city_value_outliers,
    value_analysis.county_map_grid,
    value_analysis.value_box_stats,
    value_analysis.value_histograms_by_county,
    value_analysis.approx_value_density,
    value_analysis.approx_trim_values,
    value_analysis.spearman_value_tests,
    value_analysis.target_correlations,
    clustering.kmeans_location,
    clustering.kmeans_house_traits,
    clustering.elbow_table,
    clustering.assign_clusters,
    clustering.label_roll_locations,
    clustering.repeatable_location_clusters,
    clustering.cluster_error_tests,
    clustering.cluster_error_intervals,
    clustering.cluster_map_grid,
    error_models.county_error_models,
    error_models.score_extract_errors,
    error_models.eliminate_error_features,
    error_models.error_model_with_clusters,
    error_models.error_model_scores,
    value_models.county_model_tables,
    value_models.fit_simple_value_models,
    value_models.fit_extended_value_models,
    value_models.fit_city_value_models,
    value_models.score_roll_values,
    value_evaluation.baseline_predictions,
    value_evaluation.compare_value_models,
    value_evaluation.explained_share,
    value_evaluation.holdout_value_models,
    value_evaluation.models_beat_baseline,
    value_evaluation.value_model_residuals,
    value_evaluation.value_residual_grid,
    sale_streams.stream_latest_sales,
    sale_streams.stream_monthly_county_error,
    sale_streams.stream_value_scoring,
    extract_streams.stream_snapshot_ingest,
)

JOBS = {job.__name__: job for job in _JOBS}

# Maps each job that persists its own result to the name of that table in its output directory.
RESULT_TABLES = {
    acquisition.cache_acquired_snapshot: "acquired_snapshot",
    landing.land_acquired_table: "acquired",
    landing.land_customers: "customers",
    extracts.load_snapshot_csv: extracts.PARSED_TABLE,
    extracts.load_extract_files: extracts.PARSED_TABLE,
    extracts.snapshot_rejected_lines: extracts.QUARANTINE_TABLE,
    cleaning.clean_properties: "clean_properties",
    cleaning.clean_from_snapshot: "clean_properties",
    cleaning.merge_identical_parcels: "merged_parcels",
    cleaning.outlier_rule_rejects: "checked_sales",
    customers.prepare_mall_customers: "prepared_customers",
    model_inputs.prepare_model_inputs: "model_inputs",
    clustering.assign_clusters: "clustered_sales",
    clustering.label_roll_locations: "labelled_roll",
    clustering.cluster_error_tests: "cluster_error_tests",
    error_models.score_extract_errors: "scored_extract_sales",
    error_models.error_model_with_clusters: "error_predictions",
    value_models.county_model_tables: "county_model_tables",
    value_models.fit_simple_value_models: value_models.SIMPLE.table_name,
    value_models.fit_extended_value_models: value_models.EXTENDED.table_name,
    value_models.score_roll_values: "scored_parcels",
    value_evaluation.compare_value_models: "value_model_comparison",
    value_evaluation.holdout_value_models: "value_model_holdout",
    sale_streams.stream_latest_sales: "latest_sales",
    sale_streams.stream_monthly_county_error: "monthly_errors",
    sale_streams.stream_value_scoring: "scored_sales",
    extract_streams.stream_snapshot_ingest: "ingest_report",
}
