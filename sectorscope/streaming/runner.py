"""Run streaming queries that write to the warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from sectorscope.streaming.logs import upsert_batch, versioned_log_spec
from sectorscope.warehouse import TableSpec, Warehouse


def process_available_batches(
    warehouse: Warehouse,
    job_name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call `process_batch` with each of the job's pending micro-batches and its batch number.

    On restart, an unfinished batch is replayed with the same number, so `process_batch` must be
    idempotent. A batch is recomputed for every action, in a session without adaptive query
    execution. Use a `temporary_copy` to read it twice or to join it on a potentially skewed key.
    """
    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{warehouse.root}/streams/{job_name}")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def write_streaming_aggregate(
    warehouse: Warehouse, spec: TableSpec, aggregate: DataFrame
) -> None:
    """Write a streaming aggregate, upserting only each batch's changed groups. Read it with `logs.read_current_rows`."""
    log = warehouse.table(versioned_log_spec(spec))

    def process_batch(updates: DataFrame, batch_no: int) -> None:
        if log.has_batch(f"batch{batch_no}"):
            # The rows are already written, but Spark only commits the aggregation state if the batch is computed.
            updates.write.format("noop").mode("append").save()
        upsert_batch(warehouse, spec, updates, batch_no)

    process_available_batches(
        warehouse, spec.name, aggregate.select(*spec.columns), process_batch
    )
