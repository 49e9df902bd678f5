"""Registry of jobs, keyed by name and listed in pipeline order."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from quayside.plans import (
    boosting,
    cleaning,
    comparison,
    correlation,
    delivery,
    exploration,
    features,
    forest,
    ingestion,
    quality,
    scores,
    stages,
    updates,
)
from quayside.streaming import exports, feed, models

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        ingestion.ingest_shipment_csv,
        ingestion.ingest_csv_by_header,
        ingestion.csv_reject_report,
        ingestion.infer_csv_schema,
        quality.column_quality_profile,
        quality.approx_distinct_profile,
        quality.quality_gate,
        quality.repeated_id_report,
        cleaning.clean_shipments,
        cleaning.clean_shipments_approximate,
        cleaning.impute_missing_values,
        cleaning.category_spelling_map,
        cleaning.validate_ranges,
        cleaning.repair_shipments,
        cleaning.outlier_cascade_report,
        cleaning.flag_outliers_one_pass,
        cleaning.remove_outliers_until_stable,
        cleaning.cleaning_impact,
        delivery.publish_cleaned_analytics,
        delivery.cleaned_summary,
        delivery.publish_delivery_performance,
        delivery.publish_to_database,
        delivery.delivery_performance_cube,
        delivery.best_and_worst_warehouses,
        delivery.late_factor_significance,
        exploration.build_exploration_report,
        exploration.describe_numerics,
        exploration.numeric_histograms,
        exploration.box_plot_statistics,
        exploration.approx_quartiles,
        exploration.categorical_profile,
        correlation.correlate_cleaned_features,
        correlation.analyse_target_correlations,
        correlation.target_correlation_strength,
        correlation.top_correlated_pairs,
        correlation.strongest_target_correlations,
        correlation.late_drivers_by_warehouse,
        features.derive_shipment_features,
        features.category_codes,
        features.build_ml_dataset,
        features.encode_pending_shipments,
        features.split_train_test,
        features.train_test_balance,
        stages.run_stages,
        stages.run_features_then_analytics,
        stages.csv_to_analysis_tables,
        stages.run_from_settings,
        stages.run_example_settings,
        updates.merge_shipment_updates,
        updates.refresh_route_totals,
        updates.append_batch_history,
        updates.warehouse_batch_trend,
        scores.classification_metrics,
        scores.confusion_matrix,
        scores.class_report,
        scores.roc_curve,
        scores.ranking_quality,
        scores.best_decision_threshold,
        scores.approx_roc_curve,
        scores.calibrate_model_scores,
        scores.model_errors_by_route,
        scores.model_agreement,
        forest.train_forest,
        forest.evaluate_saved_forest,
        forest.forest_grid_search,
        forest.forest_feature_importance,
        forest.score_pending_shipments,
        forest.backtest_dispatch_predictions,
        forest.forest_on_cleaned_dataset,
        boosting.train_boosted_trees,
        boosting.evaluate_saved_boosted_trees,
        boosting.boosting_learning_curve,
        boosting.boosted_feature_importance,
        comparison.compare_model_metrics,
        comparison.compare_model_curves,
        comparison.compare_model_importances,
        comparison.compare_importance_with_correlation,
        exports.stream_ingest_csv,
        feed.stream_clean_updates,
        feed.stream_route_performance,
        feed.stream_daily_delivery,
        feed.stream_quality_gate,
        feed.stream_running_statistics,
        models.stream_score_updates,
        models.stream_model_monitor,
    )
}
