"""Jobs that maintain the full tick history, partitioned by day."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quayhouse.domain.ticks import filter_valid_id_and_time, with_tick_day
from quayhouse.functions.time import DAY, timestamp_literal
from quayhouse.tables import CopyOnWriteTable, Target


def archive_ticks(
    spark: SparkSession, ticks: DataFrame, target: Target
) -> CopyOnWriteTable:
    """Overwrite the history with unfiltered ``ticks``. Null dates go to a separate partition."""
    table = _open_history_table(spark, target)
    table.overwrite(with_tick_day(ticks))
    return table


def backfill_days(
    spark: SparkSession,
    ticks: DataFrame,
    target: Target,
    start_date: date,
    end_date: date,
) -> CopyOnWriteTable:
    """Backfill an inclusive date range to pick up late-arriving ticks.

    Partitions in the range are overwritten with the valid, deduplicated source ticks. Other
    partitions are not rewritten.
    """
    if end_date < start_date:
        raise ValueError(
            f"The range ends on {end_date}, before it starts on {start_date}"
        )
    days = [
        start_date + DAY * offset for offset in range((end_date - start_date).days + 1)
    ]
    # Filter on the source column because a predicate on the derived day cannot be pushed down.
    start, end = (
        timestamp_literal(datetime.combine(day, time()))
        for day in (start_date, end_date + DAY)
    )
    in_range_df = filter_valid_id_and_time(ticks).filter(
        (col("last_updated") >= start) & (col("last_updated") < end)
    )

    table = _open_history_table(spark, target)
    backfill_df = with_tick_day(in_range_df.dropDuplicates(["seq"]))
    table.replace_partitions(backfill_df, {(day.isoformat(),) for day in days})
    return table


def _open_history_table(spark: SparkSession, target: Target) -> CopyOnWriteTable:
    return CopyOnWriteTable(spark, target, partition_by=("tick_day",))
