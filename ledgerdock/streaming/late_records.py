"""Route records that arrive behind the stream's event-time watermark to a separate table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, when

from ledgerdock.functions.times import (
    EPOCH,
    batch_run_time,
    seconds_between,
    time_literal,
)
from ledgerdock.jobs.transactions import get_high_water_mark
from ledgerdock.operators.screening import valid_records
from ledgerdock.schemas import TRANSACTIONS
from ledgerdock.sources.storage import materialize, temporary_folder
from ledgerdock.sources.warehouse import Warehouse
from ledgerdock.streaming.job import StreamJob

_LATE_SCHEMA = (
    "record_no bigint, batch_date date, transaction_id string, transaction_date timestamp_ntz, "
    "mark timestamp_ntz, seconds_late bigint"
)


class LateRecords(StreamJob):
    """Append valid records with an event time at or before their delivery's watermark to ``table``.

    The watermark is the latest event time already stored or delivered on an earlier day, excluding times that
    were in the future on arrival. Spark's built-in watermark would silently drop late rows and be advanced by
    future-dated ones.
    """

    def __init__(self, warehouse: Warehouse):
        self.stored = warehouse.transactions
        self.newest_dates = warehouse.derived(
            "delivery_marks", "batch_date date, newest timestamp_ntz"
        )
        self.table = warehouse.derived("late_records", _LATE_SCHEMA)

    def transform(self, records: DataFrame) -> DataFrame:
        valid_df = valid_records(records, TRANSACTIONS)
        return valid_df.select(
            "record_no", "batch_date", "transaction_id", "transaction_date"
        )

    def apply(self, batch_df: DataFrame, batch_name: str) -> None:
        event_time = col("transaction_date")
        with temporary_folder(batch_df.sparkSession, "arrivals") as folder:
            records = materialize(batch_df, folder)
            max_event_time = F.max(
                when(event_time <= batch_run_time(), event_time)
            ).alias("newest")
            self.newest_dates.append_once(
                records.groupBy("batch_date").agg(max_event_time), batch_name
            )
            late_df = records.join(self._marks(), "batch_date").filter(
                event_time <= col("mark")
            )
            self.table.append_once(
                late_df.withColumn(
                    "seconds_late", seconds_between(event_time, col("mark"))
                ),
                batch_name,
            )

    def _marks(self) -> DataFrame:
        """Return one watermark per delivery day, few enough rows for an unpartitioned window and a broadcast."""
        min_watermark = max(
            EPOCH, get_high_water_mark(self.stored, self.stored.latest())
        )
        prior_days_window = Window.orderBy("batch_date").rowsBetween(
            Window.unboundedPreceding, -1
        )
        daily_max_df = (
            self.newest_dates.read()
            .groupBy("batch_date")
            .agg(F.max("newest").alias("newest"))
        )
        watermark = greatest(
            F.max("newest").over(prior_days_window), time_literal(min_watermark)
        )
        return broadcast(daily_max_df.select("batch_date", watermark.alias("mark")))
