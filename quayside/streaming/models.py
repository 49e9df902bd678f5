"""Streaming jobs for model scoring and monitoring. An outcome of 1 means a late delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from quayside.operators.classification import confusion_counts
from quayside.operators.updates import deduplicate_updates
from quayside.plans.forest import SCORING_FOREST, fit_scoring_forest
from quayside.plans.modelling import ModelJob
from quayside.plans.scores import BY_MODEL
from quayside.schema import ID, NUMERICS, OUTCOME, SCORE_SCHEMA
from quayside.sources.tables import Folders
from quayside.streaming.feed import read_update_stream
from quayside.streaming.runner import TriggerConfig, StreamJob


def stream_score_updates(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    model_dir: Folders | None = None,
) -> DataFrame:
    """Score deduplicated dispatches (updates with a null outcome) with the saved forest model."""
    job = StreamJob(spark, output_dir, pace)
    dispatches_df = deduplicate_updates(
        read_update_stream(job, data_dir).filter(isnull(OUTCOME)), ID, *NUMERICS
    )
    model_job = ModelJob(spark, data_dir, output_dir, model_dir)
    scored_df = (
        model_job.stored(SCORING_FOREST, fit_scoring_forest).load().score(dispatches_df)
    )
    predictions_df = scored_df.select(
        "update_id", ID, "scored", "probability", "prediction"
    )
    return job.append(predictions_df, "dispatch_predictions")


def stream_model_monitor(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain each model's confusion matrix, accuracy and log loss over the prediction log."""
    job = StreamJob(spark, output_dir, pace)
    metrics_df = confusion_counts(
        job.source(data_dir, "model_scores", SCORE_SCHEMA), BY_MODEL
    )
    return job.keep_current(metrics_df.drop("n"), "model_monitor")
