"""Learn-action jobs filtered by the control allowlist, in batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logetl.operators import app
from logetl.operators.allowlist import allowed_pairs, keep_allowed, newest_version
from logetl.operators.checked import accepted
from logetl.plans.common import store_logs
from logetl.sources.logs import LOG_KEY, dedupe_rows, read_table
from logetl.streaming.allowlist import live_allowlisted

ALLOWLIST_VERSIONS = "allowlist_versions"


def learn_action_allowlisted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn-action rows allowed by the newest control version (batch semi-join)."""
    candidates = app.learn_action_candidates(store_logs(spark, data_dir, [app.LEARN_ACTION_STORE]))
    names = allowed_pairs(newest_version(read_table(spark, data_dir, ALLOWLIST_VERSIONS)))
    kept = keep_allowed(candidates, names)
    rows = accepted(app.parse_learn_action(kept), [*LOG_KEY, *app.LEARN_ACTION_COLUMNS, "dt"])
    return dedupe_rows(rows).select(*app.LEARN_ACTION_COLUMNS, "dt")


def live_allowlist_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the live allowlist job: each log against the version in
    effect when it arrived."""
    logs = store_logs(spark, data_dir, [app.LEARN_ACTION_STORE])
    versions = read_table(spark, data_dir, ALLOWLIST_VERSIONS)
    return dedupe_rows(live_allowlisted(logs, versions))


