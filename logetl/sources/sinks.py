"""Document sinks: daily datasets, one partition per day.

A daily dataset is the file form of a per-day search index: each row is one
document, partitioned by ``dt`` (the day of the row's own ``date_time``, so a
late row lands in its own day). Streaming writers add their own name and
``batch_id`` as further partition levels and overwrite exactly the partitions of
their micro-batch: a replayed batch is harmless, and several jobs can share a dataset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logetl.functions.text import day_key, snake_case, utc_millis
from logetl.sources.workspace import is_folder

BATCH_COLUMN = "batch_id"
WRITER_COLUMN = "writer"


def to_documents(df: DataFrame, date_column: str = "dateTime") -> DataFrame:
    """Rename columns to document field names (snake_case) and add ``timestamp``:
    the document's date-time text read as UTC, to milliseconds."""
    renamed = df.toDF(*[snake_case(c) for c in df.columns])
    date_col = snake_case(date_column)
    return renamed.withColumn("timestamp", utc_millis(F.col(date_col)))


def index_name(topic: str, dt: F.Column) -> F.Column:
    """The daily index a document belongs to: ``<topic>_<yyyyMMdd>``."""
    return F.concat(F.lit(f"{topic}_"), dt)


def with_day(df: DataFrame, date_column: str = "date_time") -> DataFrame:
    """Add ``dt``: the day of ``date_column`` as ``yyyyMMdd``."""
    return df.withColumn("dt", day_key(F.col(date_column)))


def write_daily_batch(
    rows: DataFrame,
    path: str,
    batch_id: int,
    fmt: str = "parquet",
    partitions: tuple[str, ...] = ("dt",),
    writer: str = "stream",
    **options: str,
) -> None:
    """Write one micro-batch of documents, replacing only that batch's partitions.

    Rewriting the same batch id gives the same files, so a replay after a
    failure adds nothing. ``fmt`` and ``options`` pass through to the writer,
    for a connector that writes to a search index instead of files. Rows are
    gathered by partition first: a day gets files of a good size, and more of
    them if it is large, instead of one from every task.
    """
    if partitions:
        rows = rows.hint("rebalance", *[F.col(p) for p in partitions])
    (
        rows.withColumn(WRITER_COLUMN, F.lit(writer))
        .withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**options)
        .partitionBy(*partitions, WRITER_COLUMN, BATCH_COLUMN)
        .format(fmt)
        .save(path)
    )


def read_daily_dataset(
    spark: SparkSession, path: str, schema: T.StructType, day: str | None = None
) -> DataFrame:
    """A daily dataset in its declared schema; with ``day``, that day only.

    ``dt`` is read as text (path inference would make it a number), fields
    the schema does not declare are ignored, and the ``day`` filter prunes
    every other day's directory. A dataset that no job has written yet is empty. Works for datasets written by the streaming
    jobs (with ``batch_id`` directories) and by ``write_daily_dataset``.
    """
    full = T.StructType(
        [f for f in schema.fields if f.name not in ("dt", WRITER_COLUMN, BATCH_COLUMN)]
        + [T.StructField("dt", T.StringType()), T.StructField(WRITER_COLUMN, T.StringType()), T.StructField(BATCH_COLUMN, T.LongType())]
    )
    if is_folder(spark, path) is None:
        return spark.createDataFrame([], full).drop(WRITER_COLUMN, BATCH_COLUMN)
    rows = spark.read.schema(full).parquet(path)
    if day is not None:
        rows = rows.where(F.col("dt") == F.lit(day))
    return rows.drop(WRITER_COLUMN, BATCH_COLUMN)


def write_daily_dataset(rows: DataFrame, path: str, fmt: str = "parquet", **options: str) -> None:
    """Batch write of documents: replaces the ``dt`` partitions present in ``rows``
    and leaves every other day as it is (for backfills and reruns of past days)."""
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**options)
        .partitionBy("dt")
        .format(fmt)
        .save(path)
    )
