"""Evaluation of trained models on labelled shipments, and model comparison."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, try_divide, when, zeroifnull

from quayside.functions.outcomes import prediction
from quayside.ml.model import LateModel
from quayside.operators import classification, curves
from quayside.operators.columns import create_local_dataframe, union_with_label
from quayside.operators.ordering import rank_small_table
from quayside.schema import ID, OUTCOME
from quayside.sources.tables import write_and_reload, write_csv
from quayside.workspace import checkpoint, run_concurrently

_BY_SUBSET = ["subset"]


@dataclass(frozen=True)
class Evaluation:
    """A model's saved ``scores``, with one row of metrics per ``subset`` in ``figures``."""

    scores: DataFrame
    figures: DataFrame

    def predictions(self, subset: str = "test") -> DataFrame:
        """Return ``id``, ``actual``, ``probability`` and ``prediction`` for a subset's rows."""
        return self.scores.filter(col("subset") == subset).select(
            ID,
            col(OUTCOME).alias("actual"),
            "probability",
            prediction().alias("prediction"),
        )

    def summary(self, subset: str = "test") -> DataFrame:
        """Return one row with a subset's counts, weighted metrics, ROC AUC and PR AUC."""
        weighted_metrics = [
            name for name in classification.METRICS if not name.startswith("late_")
        ]
        count_columns = (
            "n",
            col("positives").alias("n_late"),
            *classification.CONFUSION_CELLS,
        )
        metrics_df = self.figures.filter(col("subset") == subset)
        return metrics_df.select(*count_columns, *weighted_metrics, "roc_auc", "pr_auc")

    def metrics(self) -> DataFrame:
        """Return a ``score`` per ``subset`` and ``metric``, defined identically for all models."""
        metrics_df = self.figures.withColumnRenamed("roc_auc", "auc")
        long_df = metrics_df.unpivot(
            ["subset", "n"], ["auc", *classification.METRICS], "metric", "score"
        )
        return long_df.select("subset", "metric", "n", "score")

    def write_details(self, output_dir: str, subset: str = "test") -> None:
        """Write a subset's confusion matrix, classification report and ROC curve."""
        in_subset = col("subset") == subset
        confusion_matrix = classification.confusion_cells(
            self.figures.filter(in_subset)
        )
        class_report = classification.classification_report(
            self.figures.filter(in_subset)
        )

        def write_roc_curve() -> None:
            points = curves.curve_points(self.scores.filter(in_subset), _BY_SUBSET)
            write_and_reload(
                curves.roc_points(points, ()), f"{output_dir}/roc_curve.parquet"
            )

        run_concurrently(
            self.scores.sparkSession,
            lambda: write_csv(
                confusion_matrix, f"{output_dir}/confusion_matrix.csv", single_file=True
            ),
            lambda: write_csv(
                class_report, f"{output_dir}/class_report.csv", single_file=True
            ),
            write_roc_curve,
        )


def evaluate(
    model: LateModel, subsets: Mapping[str, DataFrame], output_dir: str
) -> Evaluation:
    """Score each named subset of usable shipments once, save the scores and compute metrics."""
    scored_df = model.score(union_with_label(subsets, "subset")).select(
        "subset", ID, OUTCOME, "probability"
    )
    scores = write_and_reload(scored_df, f"{output_dir}/scores.parquet")
    counts = classification.with_metrics(
        classification.confusion_counts(scores, _BY_SUBSET)
    )
    auc_df = curves.curve_areas(curves.curve_points(scores, _BY_SUBSET), _BY_SUBSET)
    metrics_df = (
        create_local_dataframe(scores.sparkSession, zip(subsets), "subset string")
        .join(counts.join(auc_df, "subset"), "subset", "left")
        .fillna(0, ["n", "positives", "negatives", *classification.CONFUSION_CELLS])
    )
    return Evaluation(scores, checkpoint(metrics_df))


def compare_importances(importances: Mapping[str, DataFrame], top_n: int) -> DataFrame:
    """Return the top features by mean importance, after scaling each model's maximum to 1."""
    scaled_importance = _scale_by_max(col("importance"), Window.partitionBy("model"))
    scaled_df = union_with_label(importances, "model").withColumn(
        "scaled", zeroifnull(scaled_importance)
    )
    importance_by_model = {
        name: F.max(when(col("model") == name, col("scaled"))) for name in importances
    }
    features = scaled_df.groupBy("feature").agg(
        *[
            expr.isNotNull().alias(f"in_{name}")
            for name, expr in importance_by_model.items()
        ],
        *[
            zeroifnull(expr).alias(f"{name}_importance")
            for name, expr in importance_by_model.items()
        ],
        (F.sum("scaled") / len(importances)).alias("avg_importance"),
    )
    return _top(features, "avg_importance", top_n)


def compare_importance_to_correlation(
    importances: DataFrame, correlations: DataFrame, top_n: int
) -> DataFrame:
    """Return the most important features in ``correlations``, scaling both measures among them."""
    joined_df = correlations.join(
        importances.select("feature", "importance"), "feature", "left"
    )
    global_window = Window.partitionBy()
    return _top(joined_df.fillna(0.0, "importance"), "importance", top_n).select(
        "feature",
        "correlation",
        _scale_by_max(F.abs("correlation"), global_window).alias("correlation_norm"),
        "importance",
        _scale_by_max(col("importance"), global_window).alias("importance_norm"),
        "position",
    )


def _top(features: DataFrame, sort_column: str, top_n: int) -> DataFrame:
    sort_keys = (desc(sort_column), "feature")
    return rank_small_table(features.orderBy(*sort_keys).limit(top_n), *sort_keys)


def _scale_by_max(value: Column, window: WindowSpec) -> Column:
    return try_divide(value, F.max(value).over(window))
