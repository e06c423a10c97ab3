"""Starting and draining streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_batches(
    source: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: str = "available_now",
    name: str | None = None,
) -> StreamingQuery:
    """Run `handle(batch, batch_id)` for every micro-batch of `source`.

    trigger: 'available_now' drains what is there and stops; 'once' takes a
    single batch; anything else is a processing-time interval such as
    '1 minute'.
    """
    w = source.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if trigger == "available_now":
        w = w.trigger(availableNow=True)
    elif trigger == "once":
        w = w.trigger(once=True)
    else:
        w = w.trigger(processingTime=trigger)
    return w.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a draining query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
