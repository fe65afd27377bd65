"""Streaming query runners that apply each micro-batch to a store exactly once."""

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wattledger.errors import InputError
from wattledger.scratch import new_scratch_path
from wattledger.session import settings
from wattledger.sinks.store import Commit, ResultStore
from wattledger.sources.storage import HadoopStorage

ApplyBatch = Callable[[Commit, DataFrame], object]

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_start_lock = Lock()


def start_stream(
    stream: DataFrame,
    store: ResultStore,
    apply_batch: ApplyBatch,
    interval: str | None = None,
) -> StreamingQuery:
    """Run ``apply_batch`` on each micro-batch's new rows, with one commit per batch.

    With a trigger ``interval``, such as ``"5 minutes"``, the query runs until stopped. Otherwise it
    processes the available data and terminates. In both cases, restarting on the same store resumes
    the query. The batch ID is saved in the commit, so a replayed batch is not applied twice.
    """
    return _build_foreach_batch_writer(stream, store, apply_batch, interval).start()


def start_aggregation_stream(
    agg_df: DataFrame,
    store: ResultStore,
    apply_batch: ApplyBatch,
    interval: str | None = None,
    output_mode: str = "complete",
    state_partitions: int = 4,
) -> StreamingQuery:
    """Like :func:`start_stream`, for an aggregation whose state is far smaller than its input.

    By default, the state store uses the session's shuffle partition count, which is sized for raw
    rows, and Spark checkpoints every partition in every batch. A query copies the session config at
    startup, so the count is overridden with ``state_partitions`` only while the query starts.
    """
    writer = _build_foreach_batch_writer(
        agg_df, store, apply_batch, interval
    ).outputMode(output_mode)
    with _start_lock, settings(
        agg_df.sparkSession, {_SHUFFLE_PARTITIONS: state_partitions}
    ):
        return writer.start()


def start_polling(
    spark: SparkSession, poll: Callable[[], object], interval: str | None = None
) -> StreamingQuery:
    """Start a query that calls ``poll`` at each trigger ``interval``, or once if none is given.

    Use this for sources that Spark cannot stream from. ``poll`` must track its own progress.
    """
    reader = spark.readStream.format("rate-micro-batch").options(
        rowsPerBatch=1, numPartitions=1
    )
    writer = _build_triggered_writer(reader.load(), interval).foreachBatch(
        lambda batch, batch_id: poll()
    )
    return writer.option("checkpointLocation", new_scratch_path(spark, "clock")).start()


def _build_triggered_writer(
    stream: DataFrame, interval: str | None
) -> DataStreamWriter:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return stream.writeStream.trigger(**trigger)


def _build_foreach_batch_writer(
    stream: DataFrame, store: ResultStore, apply_batch: ApplyBatch, interval: str | None
) -> DataStreamWriter:
    checkpoint = f"{store.path}/_checkpoint"
    if (
        "batch_id" in store.progress
        and HadoopStorage(store.spark).status(checkpoint) is None
    ):
        # Batch IDs would restart at 0, so new batches would be skipped as replays.
        raise InputError(
            f"{checkpoint} is gone; start the stream on a new output folder"
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.progress.get("batch_id", -1):
            # Spark saves a batch's aggregation state only when the batch is evaluated.
            batch.write.format("noop").mode("append").save()
            return
        with store.commit() as commit:
            apply_batch(commit, batch)
            commit.progress["batch_id"] = batch_id

    return (
        _build_triggered_writer(stream, interval)
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
    )
