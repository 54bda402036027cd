"""Helpers for running streaming queries that write to stored tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillbook.operators.frames import empty_df
from tillbook.session import override_settings
from tillbook.sources.store import StoredTable

MAX_STATE_STORES = 16

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a streaming query.

    By default, the query processes all available files and then stops. If `every` is set to a trigger
    interval, such as '1 minute', it polls for new files until stopped.
    """

    files_per_batch: int | None = None
    every: str | None = None


CATCH_UP = Pace()


def run_stream(
    stream_df: DataFrame,
    folder: str,
    on_batch: Callable[[DataFrame, int], None],
    pace: Pace,
) -> None:
    """Call `on_batch` for each micro-batch of `stream_df`, checkpointing in `folder` alongside the output tables.

    After a restart, the last batch may be replayed with the same rows and batch ID.
    """
    # Each batch belongs to the stream's cloned session, where AQE may be disabled. A union uses the session of
    # its left side, so this rebinds the batch to the caller's session, where AQE handles skewed keys.
    caller_empty_df = empty_df(
        stream_df.sparkSession, stream_df.schema.toNullable().toDDL()
    )
    writer = stream_df.writeStream.foreachBatch(
        lambda batch, batch_id: on_batch(caller_empty_df.union(batch), batch_id)
    )
    _await_termination(_start(writer, folder, pace))


def run_aggregate(
    totals: DataFrame, folder: str, table: StoredTable, pace: Pace
) -> None:
    """Sync `table` with a low-cardinality streaming aggregation by upserting the groups each batch updates.

    The rows are cumulative totals, so merging a replayed batch is idempotent. A replay must not be skipped,
    because Spark commits the streaming state only when the batch is computed.
    """
    spark = totals.sparkSession
    writer = totals.writeStream.outputMode("update").foreachBatch(
        lambda batch, _: table.merge(batch)
    )
    # Spark keeps one state store per shuffle partition, and the count is fixed when the query first starts.
    num_state_stores = min(
        int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)), MAX_STATE_STORES
    )
    with override_settings(spark, {_SHUFFLE_PARTITIONS_SETTING: str(num_state_stores)}):
        query = _start(writer, folder, pace)
    _await_termination(query)


def _start(writer: DataStreamWriter, folder: str, pace: Pace) -> StreamingQuery:
    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def _await_termination(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    finally:
        query.stop()
