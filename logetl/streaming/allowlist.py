"""The live allowlist job: learn-action logs filtered by a replaceable control list.

The control versions arrive on their own stream and are appended, exactly
once, to a control table. Each micro-batch of logs reads that table and keeps
a log when its function is allowed by the version in effect at the log's
arrival, so a new list applies to later data only and logs that arrived
before the first list are dropped for good. Every batch also records which
versions it used.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from logetl.operators.allowlist import keep_allowed_by_version
from logetl.operators.app import LEARN_ACTION_COLUMNS, LEARN_ACTION_STORE, learn_action_candidates, parse_learn_action
from logetl.operators.checked import accepted
from logetl.sources.logs import flatten_groups
from logetl.sources.sinks import write_daily_batch
from logetl.sources.workspace import is_folder
from logetl.streaming.runner import _start, writer_name

CONTROL_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("functions", T.ArrayType(T.StringType())),
    ]
)

LIVE_COLUMNS = [*LEARN_ACTION_COLUMNS, "version", "dt"]


def start_control_table(
    versions: DataFrame, control_path: str, checkpoint: str, trigger: Mapping[str, object] | None = None
) -> StreamingQuery:
    """Append control versions from their stream to the control table (exactly once)."""
    writer = (
        versions.writeStream.format("parquet")
        .option("path", control_path)
        .option("checkpointLocation", checkpoint)
        .trigger(**(dict(trigger) if trigger else {"availableNow": True}))
    )
    return writer.start()


def read_control_table(spark, control_path: str) -> DataFrame:
    """The control versions committed so far (empty before the first)."""
    if is_folder(spark, control_path) is None:
        return spark.createDataFrame([], CONTROL_SCHEMA)
    return spark.read.schema(CONTROL_SCHEMA).parquet(control_path)


def live_allowlisted(logs: DataFrame, versions: DataFrame) -> DataFrame:
    """Learn-action rows allowed by the version in effect at arrival, with ``version``."""
    candidates = learn_action_candidates(logs)
    kept = keep_allowed_by_version(candidates, versions)
    return accepted(parse_learn_action(kept, extra=["version"]), ["batch_seq", "group_pos", "log_pos", *LIVE_COLUMNS])


def start_live_allowlist(
    groups: DataFrame,
    control_path: str,
    root: str,
    checkpoint: str,
    dataset: str = "learn_action_live_allowlist",
    trigger: Mapping[str, object] | None = None,
) -> StreamingQuery:
    """Run the allowlist job; rows go to ``root/<dataset>`` and the versions each
    batch used to ``root/_control_usage``."""
    writer = writer_name(checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        versions = read_control_table(spark, control_path)
        rows = live_allowlisted(flatten_groups(batch, [LEARN_ACTION_STORE]), versions)
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_daily_batch(rows.drop("batch_seq", "group_pos", "log_pos"), f"{root}/{dataset}", batch_id, writer=writer)
            usage = rows.groupBy("version").agg(F.count(F.lit(1)).alias("rows"))
            write_daily_batch(usage, f"{root}/_control_usage", batch_id, partitions=(), writer=writer)
        finally:
            rows.unpersist()

    return _start(groups, handle, checkpoint, trigger, None)
