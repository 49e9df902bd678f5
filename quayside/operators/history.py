"""Route metrics by arrival date, updated incrementally from any batch of the update feed."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from quayside.operators.columns import create_local_dataframe
from quayside.operators.updates import batch_messages, batch_route_figures
from quayside.sources import files
from quayside.workspace import stage


@dataclass(frozen=True)
class RouteHistory:
    """Two date-partitioned tables: route metrics and the message columns needed to compute them.

    Partitions are never finalized. When a date receives a new message, its metrics are recomputed
    from all of its messages, so the feed can be batched arbitrarily, reordered or replayed.
    """

    spark: SparkSession
    folder: str

    def add(self, updates: DataFrame) -> DataFrame:
        """Ingest new messages, recompute only the affected dates and return the full history.

        Metrics are written first. If a run fails before also writing its messages, the retry
        still treats them as new and rewrites the same metrics.
        """
        incoming = batch_messages(updates)
        existing_ids = self._messages_on(incoming).select("update_id")
        new_messages = stage(incoming.join(existing_ids, "update_id", "anti"))

        metrics = batch_route_figures(
            self._messages_on(new_messages).unionByName(new_messages)
        )
        writer = _by_day(metrics).option("partitionOverwriteMode", "dynamic")
        writer.parquet(self._location("route_history"), mode="overwrite")
        _by_day(new_messages).parquet(self._location("route_messages"), mode="append")
        return self._read("route_history", metrics.schema)

    def _messages_on(self, messages: DataFrame) -> DataFrame:
        """Read the stored messages for the batch dates present in ``messages``."""
        dates = [
            row.batch_date for row in messages.select("batch_date").distinct().collect()
        ]
        return self._read("route_messages", messages.schema).filter(
            col("batch_date").isin(dates)
        )

    def _read(self, table: str, schema: StructType) -> DataFrame:
        if not files.exists(self.spark, self._location(table)):
            return create_local_dataframe(self.spark, [], schema.toDDL())
        return (
            self.spark.read.schema(schema)
            .parquet(self._location(table))
            .select(*schema.names)
        )

    def _location(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"


def _by_day(rows: DataFrame) -> DataFrameWriter:
    return rows.hint("rebalance", "batch_date").write.partitionBy("batch_date")
