"""Run streaming queries through `foreachBatch`, with checkpointing and retries."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Pace:
    """Trigger and retry settings for a streaming query.

    Without an `interval` (e.g. "10 seconds"), the query processes all available data and stops.
    `batch_size` caps the number of files or Kafka messages per micro-batch. A failing batch is
    tried up to `attempts` times in total, with a backoff that starts at `pause_seconds` and doubles.
    """

    interval: str | None = None
    batch_size: int | None = None
    attempts: int = 3
    pause_seconds: float = 2.0

    def __post_init__(self) -> None:
        if self.attempts < 1:
            raise ValueError("a batch needs at least one attempt")


CATCH_UP = Pace()


def run_stream(
    stream_df: DataFrame,
    store: Callable[[DataFrame, str], None],
    progress: str,
    pace: Pace,
    output_mode: str = "append",
) -> None:
    """Call `store(batch_df, batch_id)` per micro-batch, resuming from the checkpoint at `progress`.

    A batch is committed only after `store` returns, so after a restart the last batch may be
    replayed with the same rows and the same `batch_id`. A batch that exhausts its retries fails the
    query; it is never skipped. If a running query is interrupted, all data available at that point
    is processed before this function returns.
    """

    def process_batch_with_retries(batch_df: DataFrame, batch_number: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_id = f"{query_id}:{batch_number}"
        for attempt in range(1, pace.attempts + 1):
            try:
                store(batch_df, batch_id)
            except Exception:
                if attempt == pace.attempts:
                    raise
                log.warning(
                    "attempt %d to store batch %s failed",
                    attempt,
                    batch_id,
                    exc_info=True,
                )
                time.sleep(pace.pause_seconds * 2 ** (attempt - 1))
            else:
                log.info("stored batch %s", batch_id)
                return

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", progress
    )
    writer = writer.foreachBatch(process_batch_with_retries)
    if pace.interval is not None:
        query = writer.trigger(processingTime=pace.interval).start()
        try:
            # Poll from Python so that a KeyboardInterrupt can be delivered between JVM calls.
            while not query.awaitTermination(1e-3):
                time.sleep(1)
        except KeyboardInterrupt:
            log.info("interrupted; storing what has arrived")
        finally:
            query.stop()
    writer.trigger(availableNow=True).start().awaitTermination()
