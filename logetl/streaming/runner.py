"""Continuous log jobs: read the log-group stream, parse, and write idempotently.

Every job has the same shape: a file stream of log groups with a declared
schema, a ledger of written groups that keeps redelivered copies out, and a
``foreachBatch`` writer that persists the micro-batch once and writes each
output by batch id, so a restart resumes from the checkpoint and a replayed
batch rewrites the same partitions instead of adding rows.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from logetl.sources.logs import GROUP_KEY, LOG_GROUPS, LOG_GROUPS_SCHEMA, distinct_groups, flatten_groups
from logetl.sources.sinks import write_daily_batch
from logetl.sources.workspace import is_folder
from logetl.streaming.keyed import upsert_batch

Build = Callable[[DataFrame], DataFrame]

#: Bytes of files that one micro-batch reads at most, so that a backlog is worked off in steps.
MAX_BATCH_BYTES = 64 << 30


def read_table_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Table ``table`` of ``folder`` as a file stream with a declared schema.

    A table stored as a folder is streamed as it is; a single-file table is
    picked out of its folder by name. A micro-batch reads ``max_files_per_trigger``
    files, or without that up to ``MAX_BATCH_BYTES`` of them.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
    location = f"{folder.rstrip('/')}/{table}.parquet"
    if is_folder(spark, location):
        return reader.parquet(location)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)


def read_log_stream(
    spark: SparkSession,
    folder: str,
    table: str = LOG_GROUPS,
    start: int | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The log-group table of ``folder`` as a stream with the declared schema.

    ``start`` (epoch seconds) begins the stream at an arrival time instead of
    the beginning: groups that arrived earlier are skipped.
    """
    stream = read_table_stream(spark, folder, table, LOG_GROUPS_SCHEMA, max_files_per_trigger)
    if start is not None:
        stream = stream.where(F.col("arrival_time") >= F.timestamp_seconds(F.lit(start)))
    return stream


def _arrival_day() -> F.Column:
    """Days since 1970 in UTC."""
    return F.floor(F.unix_seconds("arrival_time") / 86400).cast("int")


def new_groups(batch: DataFrame, ledger: str, batch_id: int) -> DataFrame:
    """The batch's groups, each once, without those that earlier batches have written.

    The ledger holds the keys of all groups written so far by arrival day, which
    copies of a group share, so only the batch's own days are read. Entries of
    this batch and later ones are ignored: a replayed batch gives the same groups.
    However late a group arrives, it is dropped only if it was written before.
    """
    spark = batch.sparkSession
    once = distinct_groups(batch)
    if is_folder(spark, ledger) is None:
        return once
    days = [r["day"] for r in batch.select(_arrival_day().alias("day")).distinct().collect()]
    keys = T.StructType([LOG_GROUPS_SCHEMA[k] for k in GROUP_KEY]).add("day", T.IntegerType()).add("batch", T.LongType())
    written = spark.read.schema(keys).parquet(ledger).where(F.col("day").isin(days) & (F.col("batch") < batch_id))
    return once.join(written.select(*GROUP_KEY), GROUP_KEY, "left_anti").select(*batch.columns)


def remember_groups(groups: DataFrame, ledger: str, batch_id: int) -> None:
    """Add a batch's groups to the ledger, replacing what a failed attempt left there."""
    keys = groups.select(*GROUP_KEY, _arrival_day().alias("day"), F.lit(batch_id).cast("long").alias("batch"))
    writer = keys.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("day", "batch").parquet(ledger)


def _start(stream: DataFrame, handle, checkpoint: str, trigger: Mapping[str, object] | None, name: str | None) -> StreamingQuery:
    """Run ``handle(groups, batch_id)`` for every micro-batch that brings groups not written yet."""
    ledger = f"{checkpoint.rstrip('/')}/written_groups"

    def once(batch: DataFrame, batch_id: int) -> None:
        groups = new_groups(batch, ledger, batch_id).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if not groups.isEmpty():
                handle(groups, batch_id)
                remember_groups(groups, ledger, batch_id)
        finally:
            groups.unpersist()

    writer = stream.writeStream.foreachBatch(once).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(dict(trigger) if trigger else {"availableNow": True}))
    return writer.start()


def writer_name(checkpoint: str) -> str:
    """A name for each checkpoint: jobs that share a dataset, and a job started anew, keep apart."""
    return hashlib.sha256(checkpoint.encode()).hexdigest()[:12]


@dataclass(frozen=True)
class KeyedOutput:
    """An output maintained as a keyed table by upsert rather than appended."""

    build: Build
    initial: DataFrame
    keys: Sequence[str]
    order: Sequence[str]


@dataclass(frozen=True)
class CheckedOutput:
    """A daily dataset and the logs that gave it no row, from one parse of the logs sent to it.

    ``check`` parses, and its result is kept while ``rows`` and ``rejects`` are written;
    the latter go to the dataset's name with ``_rejects`` added.
    """

    check: Build
    rows: Build
    rejects: Build


def start_daily_datasets(
    groups: DataFrame,
    outputs: Mapping[str, Build | KeyedOutput | CheckedOutput],
    root: str,
    checkpoint: str,
    trigger: Mapping[str, object] | None = None,
    name: str | None = None,
    prepare: Build | None = None,
    parallel_writes: int = 4,
) -> StreamingQuery:
    """Fan one read of the log stream out to several outputs.

    ``outputs`` maps an output name to a function from the batch's logs to
    its rows (with ``dt``), written as a daily dataset under ``root/<name>``,
    to a ``CheckedOutput`` for a dataset with its rejects, or to a ``KeyedOutput``
    upserted into a keyed table there. ``prepare``
    (for example one parse shared by a dataset and its rejects) runs once per
    batch and its result is cached for all outputs.
    """
    writer = writer_name(checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        shared = None
        try:
            logs = flatten_groups(batch)
            if prepare is not None:
                shared = prepare(logs).persist(StorageLevel.MEMORY_AND_DISK)
                logs = shared

            def write(item: tuple[str, Build | KeyedOutput | CheckedOutput]) -> None:
                dataset, output = item
                path = f"{root}/{dataset}"
                if isinstance(output, KeyedOutput):
                    upsert_batch(output.build(logs), output.initial, path, output.keys, output.order)
                elif isinstance(output, CheckedOutput):
                    checked = output.check(logs).persist(StorageLevel.MEMORY_AND_DISK)
                    try:
                        write_daily_batch(output.rows(checked), path, batch_id, writer=writer)
                        write_daily_batch(output.rejects(checked), f"{path}_rejects", batch_id, writer=writer)
                    finally:
                        checked.unpersist()
                else:
                    write_daily_batch(output(logs), path, batch_id, writer=writer)

            # Outputs are independent Spark jobs over the cached batch; running
            # them side by side overlaps their scheduling and commit overheads.
            with ThreadPoolExecutor(max_workers=max(1, min(parallel_writes, len(outputs)))) as pool:
                for done in [pool.submit(write, item) for item in outputs.items()]:
                    done.result()
        finally:
            if shared is not None:
                shared.unpersist()

    return _start(groups, handle, checkpoint, trigger, name)


def start_checkpointed_job(
    groups: DataFrame,
    dataset: str,
    build: Build,
    root: str,
    checkpoint: str,
    trigger: Mapping[str, object] | None = None,
) -> StreamingQuery:
    """Run one log-to-table job continuously into one daily dataset."""
    return start_daily_datasets(groups, {dataset: build}, root, checkpoint, trigger)
