"""Helpers for running `foreachBatch` queries and persisting state between micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickloom.sources.tables import Table


def start(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], object],
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to `batch_handler`, which must be idempotent.

    With an `interval` such as '5 minutes', the query runs until stopped. Without one, it processes
    all available data and terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .foreachBatch(batch_handler)
        .start()
    )


def make_stateful_handler(
    update_state: Callable[[DataFrame, DataFrame], DataFrame],
    checkpoint: str,
    schema: str,
) -> Callable[[DataFrame, int], None]:
    """Return a handler that calls `update_state` with each batch and the state it last returned.

    Batches alternate between two state tables, so a replay reads the same state as the first
    attempt. Unlike per-key state, this never routes all of a hot key's rows through one task.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def get_state_table(version: int) -> Table:
            return Table(
                batch_df.sparkSession, f"{checkpoint}/carry/{version % 2}", schema
            )

        get_state_table(batch_id).replace(
            update_state(batch_df, get_state_table(batch_id - 1).read())
        )

    return process_batch
