"""Batch and streaming transformations for the shipment update feed.

Every update is a full record. Rows with the same ``update_id`` are duplicates of one message. A
shipment's latest version is the update with the greatest ``event_time`` (nulls sort as oldest), with
ties broken by the highest ``update_id``, so the result is independent of arrival order.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_sub,
    isnotnull,
    isnull,
    lag,
    max_by,
    min_by,
    regr_count,
    struct,
    unix_date,
    weekday,
    when,
)

from quayside.functions.derived import utc_date
from quayside.functions.expressions import alias_columns
from quayside.functions.measures import missing, pearson, percentage, summary_stats
from quayside.functions.outcomes import has_outcome
from quayside.functions.spelling import (
    unified_mode,
    normalized_route,
    unified_warehouse,
)
from quayside.operators.columns import aggregate_per_column
from quayside.operators.quality import has_enough_records, is_within_missing_limit
from quayside.rules import QUALITY_LIMITS, QualityLimits
from quayside.schema import CATEGORICALS, COST, ID, NUMERICS, ON_TIME, OUTCOME

VERSION_COLUMNS = ("event_time", "update_id")


def deduplicate_updates(updates: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``update_id`` and the given columns, dropping duplicate messages.

    Streams keep every ``update_id`` in state with no watermark, as duplicates can arrive any time.
    """
    projected = updates.select("update_id", *columns)
    if projected.isStreaming:
        return deduplicate_within_arrow_batches(projected).dropDuplicates(["update_id"])
    # Duplicates match on every column, and grouping by all columns avoids a sort.
    return projected.distinct()


def deduplicate_within_arrow_batches(updates: DataFrame) -> DataFrame:
    """Deduplicate by ``update_id`` within each Arrow batch, without a shuffle.

    Spark does no partial aggregation before streaming deduplication, so a message that is
    continually redelivered would otherwise overload the task that handles its key.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["update_id"]
            yield batch.take(pc.index_in(ids.unique(), ids))

    return updates.mapInArrow(deduplicate_batches, updates.schema)


def latest_versions(versions: DataFrame, **aggs: Column) -> DataFrame:
    """Return the latest row for each id, plus any extra aggregates over that id's rows.

    Using an aggregation shuffles one row per task and id, regardless of the number of versions.
    """
    value_columns = [name for name in versions.columns if name not in (ID, *aggs)]
    latest = max_by(struct(*value_columns), struct(*VERSION_COLUMNS)).alias("winner")
    return (
        versions.groupBy(ID)
        .agg(latest, *alias_columns(aggs))
        .select(ID, "winner.*", *aggs)
    )


def dispatches(updates: DataFrame) -> DataFrame:
    """Return shipments whose first timestamped update has no outcome, with its numeric values.

    ``week_start`` is the Monday of that update's UTC week. The outcome is the latest known one.
    """
    version = struct(*VERSION_COLUMNS)
    histories = (
        updates.filter("event_time IS NOT NULL")
        .groupBy(ID)
        .agg(
            min_by(struct("event_time", OUTCOME, *NUMERICS), version).alias("first"),
            max_by(OUTCOME, when(has_outcome(), version)).alias(OUTCOME),
        )
    )
    dispatch_date = utc_date("first.event_time")
    week_start = date_sub(dispatch_date, weekday(dispatch_date)).alias("week_start")
    numerics = [f"first.{name}" for name in NUMERICS]
    return histories.filter(isnull(f"first.{OUTCOME}")).select(
        ID, week_start, *numerics, OUTCOME
    )


def batch_messages(updates: DataFrame) -> DataFrame:
    """Return deduplicated messages with their arrival date, route, outcome and cost."""
    return deduplicate_updates(
        updates, _batch_date(), normalized_route().alias("route"), OUTCOME, COST
    )


def batch_route_figures(messages: DataFrame) -> DataFrame:
    """Aggregate ``batch_messages`` by date and route: total, on-time count, late rate, mean cost."""
    return messages.groupBy("batch_date", "route").agg(
        count("*").alias("total"),
        count_if(col(OUTCOME) == ON_TIME).alias("on_time"),
        avg(OUTCOME).alias("avg_late"),
        avg(COST).alias("avg_cost"),
    )


def warehouse_trend(updates: DataFrame) -> DataFrame:
    """Compute the late rate per warehouse and arrival date, with previous and rolling 7-day rates.

    The windows run over daily totals, so they hold one row per day regardless of shipment volume.
    """
    warehouse = unified_warehouse().alias("warehouse")
    daily_totals = (
        deduplicate_updates(
            updates.filter(has_outcome()), warehouse, _batch_date(), OUTCOME
        )
        .groupBy("warehouse", "batch_date")
        .agg(count("*").alias("n"), F.sum(OUTCOME).alias("late"))
        .withColumn("day", unix_date("batch_date"))
    )
    warehouse_window = Window.partitionBy("warehouse").orderBy("day")
    window_7d = warehouse_window.rangeBetween(-6, Window.currentRow)
    late_rate = col("late") / col("n")
    return daily_totals.select(
        "warehouse",
        "batch_date",
        "n",
        late_rate.alias("late_rate"),
        lag("batch_date").over(warehouse_window).alias("previous_date"),
        lag(late_rate).over(warehouse_window).alias("previous_late_rate"),
        F.sum("n").over(window_7d).alias("n_7d"),
        (F.sum("late").over(window_7d) / F.sum("n").over(window_7d)).alias(
            "late_rate_7d"
        ),
    )


def daily_deliveries(updates: DataFrame) -> DataFrame:
    """Aggregate delivery reports by UTC event date and mode, counting any received on a later day."""
    reports = deduplicate_updates(
        updates.filter(isnotnull("event_time") & has_outcome()),
        utc_date("event_time").alias("event_date"),
        _batch_date(),
        unified_mode().alias("mode"),
        OUTCOME,
    )
    return reports.groupBy("event_date", "mode").agg(
        count("*").alias("reports"),
        F.sum(OUTCOME).alias("late"),
        avg(OUTCOME).alias("late_rate"),
        count_if(col("batch_date") > col("event_date")).alias("reported_later"),
    )


def daily_quality(
    updates: DataFrame, limits: QualityLimits = QUALITY_LIMITS
) -> DataFrame:
    """Check record and null counts against the quality limits, per arrival date and feature."""
    features = (*CATEGORICALS, *NUMERICS)
    # Shuffle only a non-null indicator for each feature rather than its value.
    indicators = [when(isnotnull(name), True).alias(name) for name in features]
    counts = aggregate_per_column(
        deduplicate_updates(updates, _batch_date(), *indicators),
        features,
        lambda name: {"records": count("*"), "missing": missing(name)},
        label="column_name",
        by=["batch_date"],
    )
    records = col("records")
    nulls = col("missing")
    passed = has_enough_records(records, limits) & is_within_missing_limit(
        nulls, records, limits
    )
    return counts.withColumns(
        {"missing_pct": percentage(nulls, records), "passed": passed}
    )


def running_statistics(updates: DataFrame) -> DataFrame:
    """Compute each numeric column's summary statistics and outcome correlation over all messages."""

    def build_aggregates(name: str) -> dict[str, Column]:
        return {
            "n": count(name),
            **summary_stats(name),
            "n_pairs": regr_count(name, OUTCOME),
            "correlation": pearson(name, OUTCOME),
        }

    return aggregate_per_column(
        deduplicate_updates(updates, *NUMERICS, OUTCOME), NUMERICS, build_aggregates
    )


def _batch_date() -> Column:
    return utc_date("received_at").alias("batch_date")
