"""Run a stream that publishes each micro-batch as exactly one release of a destination."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from keelwatch import scratch
from keelwatch.sinks.destination import Destination, Draft
from keelwatch.sinks.partitioned import PERIODS, LiveTable, record_partitioning


@dataclass(frozen=True)
class StreamOptions:
    """Trigger, rate limit and table partitioning options for a stream.

    With a trigger ``interval`` such as ``"5 minutes"``, the stream runs until stopped. Otherwise it
    processes the available data and terminates. Tables are partitioned by time ``period`` and into
    ``buckets`` asset buckets; see ``record_partitioning``. If ``prune`` is set,
    ``Destination.prune`` runs after each micro-batch.
    """

    interval: str | None = None
    files_per_batch: int | None = None
    period: str | None = None
    buckets: int | None = None
    prune: bool = False

    def __post_init__(self) -> None:
        if self.period not in (None, *PERIODS) or (
            self.buckets is not None and self.buckets < 1
        ):
            raise ValueError(
                f"The period must be one of {PERIODS}, and buckets at least 1."
            )


def initialize_table(
    table: LiveTable,
    destination: Destination,
    initial_df: DataFrame,
    options: StreamOptions,
) -> None:
    """Publish a table's initial rows if it does not already exist in the destination."""
    if table.name not in destination.current().manifest.tables:
        with destination.publishing() as draft:
            record_partitioning(draft, options.period, options.buckets)
            table.append(draft, initial_df)


def build_stream_writer(
    name: str, stream_df: DataFrame, destination: Destination, options: StreamOptions
) -> DataStreamWriter:
    """Build a writer for the named stream, with its checkpoint under the destination root."""
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    checkpoint_path = f"{destination.root}/checkpoints/{name}"
    return stream_df.writeStream.trigger(**trigger).option(
        "checkpointLocation", checkpoint_path
    )


def publish_batches(
    name: str,
    stream_df: DataFrame,
    destination: Destination,
    process_batch: Callable[[Draft, DataFrame], None],
    options: StreamOptions,
    staged: bool = True,
) -> StreamingQuery:
    """Start a stream that publishes each micro-batch, or an aggregate's updated rows, as a release.

    Each release records its batch ID, which makes publishing idempotent. If the stream stops after
    publishing but before committing its checkpoint, the batch that Spark replays is skipped.

    If ``staged`` is set, the batch is materialized so that ``process_batch`` can reuse it. Batches
    read directly from files do not need staging.
    """
    spark = destination.spark
    marker_key = f"last batch of {name}"

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_marker = [
            spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
            batch_id,
        ]
        if destination.current().manifest.notes.get(marker_key) == batch_marker:
            # Spark only rebuilds aggregation state if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with destination.publishing() as draft:
            record_partitioning(draft, options.period, options.buckets)
            process_batch(
                draft, scratch.stage(batch_df, "batch", spark) if staged else batch_df
            )
            draft.manifest.notes[marker_key] = batch_marker
        if options.prune:
            destination.prune()

    writer = build_stream_writer(name, stream_df, destination, options)
    return writer.outputMode("update").foreachBatch(publish_batch).start()
