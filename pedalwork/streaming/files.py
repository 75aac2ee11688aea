"""File streams over a landing folder and runs that drain what is available.

A run starts (or restarts) a query from its checkpoint, processes every file that has
landed and is not yet recorded in the checkpoint, and stops. Files are tracked by path,
so landed files must be immutable; a redelivery under a new name is a new file.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Bytes of landed files in one micro-batch: enough to keep some 16 cores busy with 128 MB each.
STEP_BYTES = 2 << 30


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, on local disk and in the checkpoint,
    instead of executor heap. The session's own setting returns afterwards."""
    before = spark.conf.get(PROVIDER, None)
    spark.conf.set(PROVIDER, ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(PROVIDER)
        else:
            spark.conf.set(PROVIDER, before)


def landing_stream(
    spark: SparkSession,
    path: str,
    schema,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
    **options,
) -> DataFrame:
    """A stream of rows from files landing under ``path`` (globs allowed).

    The schema is fixed: a streaming source cannot re-infer it as files arrive. Files are
    taken oldest first by modification time; a cap on each micro-batch makes a backlog be
    processed in bounded steps. Prefer ``max_bytes_per_trigger`` (see ``STEP_BYTES``): with a cap
    on files, many small files make many micro-batches, each with few busy cores. Only one cap
    may be given.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(path)


def drain(writer: DataStreamWriter, checkpoint: str, growing_state: bool = False) -> dict | None:
    """Run a stream until every available file is processed, then stop.

    ``growing_state`` is for queries whose state grows with the data, such as
    de-duplication and sessions: it is kept in RocksDB. A checkpoint keeps the kind of state
    it began with.

    Returns the last progress report. The checkpoint records offsets and commits, so a
    run that is stopped part-way resumes at the first uncommitted micro-batch.
    """
    with rocksdb_state(SparkSession.active()) if growing_state else nullcontext():
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query.lastProgress
