"""Run a streaming query and pass each micro-batch to a handler."""

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from tablerefinery.functions.names import text_literal
from tablerefinery.session import checkpoint
from tablerefinery.sinks.batches import BatchTable
from tablerefinery.sinks.warehouse import Warehouse
from tablerefinery.sources.bronze import Bronze, BronzeFolder

BatchJob = Callable[[DataFrame, int], None]

_FILE_VERSION_KEY = ("nome", "modified_at", "size_bytes")


@dataclass(frozen=True)
class Pace:
    """Batch size and trigger interval of a stream.

    Without an `interval`, the stream processes all available data and stops, which suits scheduled runs.
    With one, such as `5 minutes`, it polls for new files until it is stopped.
    """

    files_per_batch: int = 1000
    interval: str | None = None


def run_stream(
    stream: DataFrame,
    apply_batch: BatchJob,
    warehouse: Warehouse,
    target: str,
    config: Pace,
) -> None:
    """Run `apply_batch` on each micro-batch, resuming from the checkpoint of the `target` table.

    The checkpoint is stored in the warehouse so that it has the same lifetime as the tables it tracks.
    An interrupted batch is replayed with the same batch ID. Column pruning does not cross
    `apply_batch`, so select the required columns on the stream.
    """
    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    query = (
        stream.writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", warehouse.location(f"streams.{target}").uri)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def watch_files(
    bronze: Bronze,
    file_filter: Column,
    apply_batch: BatchJob,
    warehouse: Warehouse,
    target: str,
    config: Pace,
) -> None:
    """Pass bronze files matching `file_filter` to `apply_batch` as they land, like `run_stream`.

    A folder source is listed directly and anti-joined against a table of processed files, because
    Spark's file stream source skips empty files and names that start with `_` or `.`. A file that
    changes after processing, such as an upload that was still in progress, is reprocessed.
    """
    if not isinstance(bronze, BronzeFolder):
        return run_stream(
            bronze.arrivals(config.files_per_batch).filter(file_filter),
            apply_batch,
            warehouse,
            target,
            config,
        )
    processed_files = BatchTable(
        warehouse.location(f"streams.{target}") / "taken",
        "nome string, modified_at timestamp, size_bytes bigint",
    )
    while True:
        listing = bronze.listed_afresh().files.filter(file_filter)
        batch_is_full = True
        while batch_is_full:
            new_files = listing.join(
                processed_files.read(), list(_FILE_VERSION_KEY), "left_anti"
            )
            batch = checkpoint(
                new_files.orderBy("modified_at", "nome").limit(config.files_per_batch)
            )
            if batch_size := batch.count():
                apply_batch(batch, processed_files.next_batch_no())
                processed_files.write(
                    processed_files.next_batch_no(), batch.select(*_FILE_VERSION_KEY)
                )
            batch_is_full = batch_size == config.files_per_batch
        if not config.interval:
            return
        (poll_interval,) = warehouse.spark.sql(
            f"SELECT INTERVAL {text_literal(config.interval)}"
        ).first()
        time.sleep(poll_interval.total_seconds())
