"""Streaming query runner that writes each micro-batch to a stored table exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hangarcast.runtime import hadoop_path
from hangarcast.sources.loaded_tables import KeyedTable


@dataclass(frozen=True)
class RunningStream:
    """A started streaming query and its target table."""

    query: StreamingQuery
    table: KeyedTable

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return the table's rows."""
        self.query.awaitTermination()
        return self.table.read()


def start(
    stream: DataFrame,
    table: KeyedTable,
    process_batch: Callable[[DataFrame, str], None],
    interval: str | None = None,
) -> RunningStream:
    """Start a query that calls ``process_batch(batch, load_id)`` for each micro-batch.

    The callback must commit that load to ``table`` as its last step.

    With a trigger ``interval`` such as ``"1 minute"`` the query runs until stopped. Without one
    it processes the available data and terminates. The checkpoint is stored inside the table's
    folder, because the table and its source offsets are only valid together.
    """
    checkpoint = f"{table.location}/_checkpoint"
    file_system, path = hadoop_path(stream.sparkSession, checkpoint)
    if table.has_load("batch-0") and not file_system.exists(path):
        raise RuntimeError(
            f"{checkpoint} is missing, so new batches would pass for stored ones"
        )

    def process_batch_once(batch: DataFrame, batch_id: int) -> None:
        load_id = f"batch-{batch_id}"
        if table.has_load(load_id):
            # The query stopped after committing the load but before checkpointing. The batch must
            # still be computed, or an upstream stateful operator would miss it.
            batch.write.format("noop").mode("append").save()
        else:
            process_batch(batch, load_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch_once)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = writer.trigger(**trigger).start(checkpointLocation=checkpoint)
    return RunningStream(query, table)
