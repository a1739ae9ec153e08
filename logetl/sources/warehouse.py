"""The warehouse archive: typed, day-partitioned ORC copies of daily datasets.

Archive tables are ORC with ZLIB compression, partitioned by a string ``dt``.
Archiving a day replaces exactly that partition with a static
``INSERT OVERWRITE ... PARTITION (dt = ...)``: a rerun gives the same
partition, an empty day clears it, and other days never change. Reads filter
on ``dt`` so only that partition's files are listed and scanned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Archive column types of each parsed type: wider integers, single-precision doubles.
ARCHIVE_TYPE = {
    T.IntegerType(): "bigint",
    T.LongType(): "bigint",
    T.DoubleType(): "float",
    T.StringType(): "string",
}


def archive_columns(df: DataFrame, exclude: Sequence[str] = ("timestamp", "dt")) -> list[tuple[str, str]]:
    """``(name, archive type)`` of a dataset's columns, in order."""
    out = []
    for f in df.schema.fields:
        if f.name in exclude:
            continue
        out.append((f.name, ARCHIVE_TYPE.get(f.dataType, f.dataType.simpleString())))
    return out


def to_archive_rows(df: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Rows in archive types, read by name: ``''`` becomes NULL in text columns,
    integers widen to ``bigint`` and doubles become ``float``."""
    cols = []
    for name, kind in columns:
        c = F.col(name)
        if kind == "string":
            cols.append(F.nullif(c, F.lit("")).alias(name))
        else:
            cols.append(c.cast(kind).alias(name))
    return df.select(*cols)


def create_archive_table(spark: SparkSession, table: str, columns: Sequence[tuple[str, str]], location: str) -> None:
    """Declare an ORC/ZLIB archive table partitioned by string ``dt``."""
    fields = ", ".join(f"`{name}` {kind}" for name, kind in columns)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({fields}, dt string) USING orc "
        f"OPTIONS (compression 'zlib') PARTITIONED BY (dt) LOCATION '{location}'"
    )


def archive_day(spark: SparkSession, rows: DataFrame, table: str, day: str, columns: Sequence[tuple[str, str]]) -> None:
    """Replace partition ``dt = day`` of an archive table with ``rows``.

    ``rows`` holds one day of a dataset; its columns are matched by name.
    """
    if not day.isdigit():
        raise ValueError(f"day must be yyyyMMdd digits, got {day!r}")
    view = f"_archive_{table.replace('.', '_')}_{day}"
    to_archive_rows(rows, columns).createOrReplaceTempView(view)
    names = ", ".join(f"`{name}`" for name, _ in columns)
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (dt = '{day}') SELECT {names} FROM {view}")
    spark.catalog.dropTempView(view)


def archive_dataset(rows: DataFrame, table: str, columns: Sequence[tuple[str, str]], location: str) -> None:
    """Replace the partitions of all days that ``rows`` holds; other days stay as they are.

    One job writes them into the table's ``location``, where the catalog then finds new
    days. Rows are gathered by day first, so that a day gets few files.
    """
    typed = to_archive_rows(rows, [*columns, ("dt", "string")]).hint("rebalance", F.col("dt"))
    writer = typed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zlib")
    writer.partitionBy("dt").orc(location)
    rows.sparkSession.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    rows.sparkSession.catalog.refreshTable(table)


def partition_scan(spark: SparkSession, table: str, day: str) -> DataFrame:
    """One day of an archive table; the ``dt`` filter prunes every other partition."""
    return spark.table(table).where(F.col("dt") == F.lit(day))


def index_scan(rows: DataFrame, day: str, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """One day of a daily dataset in the archive's declared types, with ``dt``."""
    one_day = rows.where(F.col("dt") == F.lit(day))
    return to_archive_rows(one_day, columns).withColumn("dt", F.lit(day))
