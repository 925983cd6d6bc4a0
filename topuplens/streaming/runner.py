"""Run streams with graceful shutdown between batches and exactly-once writes to a store."""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from topuplens.sinks.store import Store, Transaction
from topuplens.workspace import Location

BatchWriter = Callable[[DataFrame, Transaction], None]


class JobStoppingError(Exception):
    """Raised to reject a batch that starts during shutdown. The batch is replayed on restart."""


def format_trigger_interval(seconds: float) -> str:
    return f"{round(seconds * 1000)} milliseconds"


class StreamJob:
    """A running stream that passes each micro-batch to ``process(batch, stream_id, batch_id)``.

    The stream ID is stored in the checkpoint, so a new checkpoint, which restarts batch IDs at 0,
    also has a new stream ID.
    """

    def __init__(
        self,
        stream: DataFrame,
        checkpoint_path: str,
        process: Callable[[DataFrame, str, int], None],
        interval_seconds: float,
    ) -> None:
        self._process = process
        self._stopping = False
        self._turned_away = False
        self._in_batch = threading.Lock()
        with self._in_batch:
            self.query = (
                stream.writeStream.foreachBatch(self._run_batch)
                .outputMode("update")
                .option("checkpointLocation", checkpoint_path)
                .trigger(processingTime=format_trigger_interval(interval_seconds))
                .start()
            )

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        with self._in_batch:
            if self._stopping:
                self._turned_away = True
                raise JobStoppingError
            self._process(batch, self.query.id, batch_id)

    def drain(self) -> None:
        """Process all available data, then stop. Raises if the job fails."""
        try:
            self._until(self.query.processAllAvailable)
        finally:
            self.stop()

    def wait(self, timeout_seconds: int | None = None) -> bool:
        """Block until termination or timeout; return whether the job ended. Raises if it fails."""
        self._until(lambda: self.query.awaitTermination(timeout_seconds))
        return not self.query.isActive

    def stop(self) -> None:
        """Wait for the running batch to finish and commit, then stop."""
        self._stopping = True
        with self._in_batch:
            pass
        self.query.stop()

    def _until(self, blocking_call: Callable[[], object]) -> None:
        try:
            blocking_call()
        except StreamingQueryException:
            if not self._turned_away:
                raise


def get_checkpoint_dir(store: Store, name: str) -> Location:
    """Return a checkpoint directory inside the store, so progress and data are kept together."""
    return store.root / "checkpoints" / name


def start_transactional_stream(
    store: Store,
    name: str,
    stream: DataFrame,
    write_batch: BatchWriter,
    interval_seconds: float,
    *,
    stateful: bool = False,
) -> StreamJob:
    """Start a job that calls ``write_batch`` in one transaction per batch.

    The transaction records the batch ID. When Spark replays a batch after a failure, it is skipped
    if already committed and reprocessed from scratch otherwise. An empty batch writes nothing.

    A ``stateful`` stream saves its state only when a batch is fully evaluated, so it bypasses the
    emptiness check and writes already committed batches to the ``noop`` sink.
    """

    def process_batch(batch: DataFrame, stream_id: str, batch_id: int) -> None:
        is_new = batch_id > store.snapshot().batches.get(stream_id, -1)
        if is_new and (stateful or not batch.isEmpty()):
            with store.transaction() as transaction:
                write_batch(batch, transaction)
                transaction.batches[stream_id] = batch_id
        elif stateful:
            batch.write.format("noop").mode("append").save()

    checkpoint_dir = get_checkpoint_dir(store, name) / "stream"
    return StreamJob(stream, checkpoint_dir.path, process_batch, interval_seconds)
