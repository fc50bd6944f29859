"""Exactly-once micro-batch processing of file feeds."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tableshift.sources.files import Folder
from tableshift.sources.layout import compact
from tableshift.sources.store import Store

FOLLOW_INTERVAL = "5 seconds"
BATCHES_PER_COMPACTION = 100

_LAST_BATCH_KEY = "last_batch"
_CHECKPOINT_DIR = "_stream"


def run_stream(
    store: Store,
    stream: DataFrame,
    apply_batch: Callable[[DataFrame], object],
    purpose: str,
    *,
    follow: bool = False,
) -> None:
    """Update the store with ``apply_batch`` for each micro-batch until the feed is exhausted.

    A batch's changes are published atomically with its batch id. If Spark replays a batch after a
    restart, either none of it was published, or the stored id shows that all of it was.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.notes[_LAST_BATCH_KEY]:
            return
        apply_batch(batch)
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            for table in list(store.tables):
                compact(store, table)
        store.publish(**{_LAST_BATCH_KEY: batch_id})

    if _LAST_BATCH_KEY not in store.notes:
        store.publish(stream=purpose, **{_LAST_BATCH_KEY: -1})
    elif store.notes["stream"] != purpose:
        raise ValueError(f"{store.root.uri} belongs to the {store.notes['stream']}")
    elif store.notes[_LAST_BATCH_KEY] >= 0 and not store.root.exists(_CHECKPOINT_DIR):
        # Without a checkpoint, batch ids restart at 0 and new batches would be skipped as replays.
        raise FileNotFoundError(
            f"the stream's progress in {store.root / _CHECKPOINT_DIR} is gone"
        )
    trigger = {"processingTime": FOLLOW_INTERVAL} if follow else {"availableNow": True}
    writer = stream.writeStream.queryName(
        f"{purpose} of {store.base} into {store.root.uri}"
    )
    writer = writer.option("checkpointLocation", store.root / _CHECKPOINT_DIR).trigger(
        **trigger
    )
    writer.foreachBatch(process_batch).start().awaitTermination()


def drain_and_stop_streams(
    spark: SparkSession, data_dir: str, purpose: str
) -> list[str]:
    """Drain and stop this session's streams for ``purpose`` that read or write ``data_dir``.

    Returns the output directory of each stopped stream.
    """
    data_uri = Folder(spark, data_dir).uri
    output_uris = []
    for query in spark.streams.active:
        query_purpose, _, uris = (query.name or "").partition(" of ")
        source_uri, _, output_uri = uris.partition(" into ")
        if query_purpose == purpose and data_uri in (source_uri, output_uri):
            query.processAllAvailable()
            query.stop()
            output_uris.append(output_uri)
    return output_uris
