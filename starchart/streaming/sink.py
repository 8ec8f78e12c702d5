"""Exactly-once sink that applies each micro-batch to the table store.

After a crash, Spark replays its last micro-batch. The batch ID is published atomically with the
tables, so a batch that was already committed is detected and skipped.

The state these jobs need grows with the data and never expires, since no line may be dropped as
late. It is therefore kept in the tables and merged with joins, not held in a state store.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starchart.scratch import scratch_scope
from starchart.sources.store import Draft, TableStore


@dataclass(frozen=True)
class BatchChanges:
    """Table drafts to publish for one micro-batch."""

    replace: Sequence[Draft] = ()
    append: Sequence[Draft] = ()


BatchStep = Callable[[DataFrame], BatchChanges]


def apply_batch_once(
    store: TableStore,
    stream_name: str,
    process_batch: BatchStep,
    batch: DataFrame,
    batch_id: int,
) -> None:
    """Process a micro-batch and publish its changes, unless it was already committed."""
    last_batch_id = store.progress(stream_name, -1)
    if batch_id < last_batch_id:
        raise RuntimeError(
            f"the saved progress of stream {stream_name} is older than its tables"
        )
    if batch_id == last_batch_id:
        # Spark still needs the batch to be evaluated so that upstream state is committed.
        batch.write.format("noop").mode("append").save()
        return
    with scratch_scope(store.spark):
        changes = process_batch(batch)
    store.publish(
        changes.replace,
        changes.append,
        f"{batch_id:012d}",
        progress={stream_name: batch_id},
    )


def start(
    stream: DataFrame,
    store: TableStore,
    stream_name: str,
    process_batch: BatchStep,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume a streaming query that is checkpointed alongside its tables.

    If ``every`` is a trigger interval, such as ``"5 minutes"``, the query keeps running.
    Otherwise it processes the available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/checkpoints/{stream_name}")
        .trigger(**trigger)
        .foreachBatch(
            lambda batch, batch_id: apply_batch_once(
                store, stream_name, process_batch, batch, batch_id
            )
        )
        .start()
    )


def read_or_empty(store: TableStore, table: str, template_df: DataFrame) -> DataFrame:
    """Read a table, or return an empty DataFrame with ``template_df``'s schema if unpublished."""
    return store.read(table) if table in store else template_df.limit(0)
