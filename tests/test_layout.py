"""Jobs read a store-partitioned log-group table with partition pruning and the same results."""

from logetl.plans import web
from logetl.sources.layout import route_log_groups, start_log_router
from logetl.sources.logs import read_log_groups
from logetl.streaming.runner import read_log_stream


def test_routed_table_gives_same_results_and_prunes(spark, small_dir, tmp_path):
    target = str(tmp_path / "routed")
    route_log_groups(spark, small_dir, target)
    routed = web.nginx_uri_request_counts(spark, target)
    direct = web.nginx_uri_request_counts(spark, small_dir)
    assert sorted(map(tuple, routed.collect())) == sorted(map(tuple, direct.collect()))
    plan = routed._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(logstore" in plan
    assert read_log_groups(spark, target).count() == read_log_groups(spark, small_dir).count()


def test_stream_router_writes_every_group_once(spark, small_dir, tmp_path):
    target = str(tmp_path / "routed" / "log_groups.parquet")
    stream = read_log_stream(spark, small_dir)
    for _ in range(2):
        start_log_router(stream, target, str(tmp_path / "ckpt")).awaitTermination()
    assert spark.read.parquet(target).count() == read_log_groups(spark, small_dir).count()
