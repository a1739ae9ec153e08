"""How far the values of a feature have moved from one day to the next.

The distance of two days is the greatest difference between their shares of rows up to
any value (the two-sample Kolmogorov-Smirnov statistic), taken over exact values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logetl.operators.timeline import running_totals
from logetl.sources.workspace import checkpointed

#: Parts of equal size, about, that a feature's values are cut into; any number gives the same result.
PARTS = 64


def daily_drift(rows: DataFrame, features: Sequence[str], day: str = "dt") -> DataFrame:
    """(feature, day, previous day, rows, previous_rows, distance) for every day but the first.

    Days are compared with the next smaller one that has rows. Equal values are counted
    before anything is sorted, and the sorted counts are spread over ranges of values.
    NaN counts as greater than every number.
    """
    values = F.array(*[F.struct(F.lit(name).alias("feature"), F.col(name).cast("double").alias("value")) for name in features])
    counts = checkpointed(rows.select(day, F.inline(values)).groupBy("feature", day, "value").agg(F.count(F.lit(1)).alias("n")))
    by_day = Window.partitionBy("feature").orderBy(day)
    days = counts.groupBy("feature", day).agg(F.sum("n").alias("rows"))
    days = days.select("*", F.lag(day).over(by_day).alias(f"previous_{day}"), F.lag("rows").over(by_day).alias("previous_rows"))
    numbers = F.when(~F.isnan("value"), F.col("value"))
    cuts = counts.groupBy("feature").agg(F.percentile_approx(numbers, [i / PARTS for i in range(1, PARTS)], 1000).alias("cuts"))

    # Each count belongs to its own day, and to the next one as the day before.
    following = days.where(F.col(f"previous_{day}").isNotNull())
    own = counts.join(F.broadcast(following.select("feature", day)), ["feature", day]).withColumn("before", F.lit(0))
    earlier = following.select("feature", F.col(day).alias("next"), F.col(f"previous_{day}").alias(day))
    moved = counts.join(F.broadcast(earlier), ["feature", day]).select("feature", F.col("next").alias(day), "value", F.lit(0).alias("n"), F.col("n").alias("before"))
    both = own.unionByName(moved).groupBy("feature", day, "value").agg(F.sum("n").alias("n"), F.sum("before").alias("before"))
    part = F.size(F.filter(F.coalesce("cuts", F.array().cast("array<double>")), lambda cut: cut <= F.col("value")))
    placed = checkpointed(both.join(F.broadcast(cuts), "feature").withColumn("part", part).drop("cuts"))
    totals = running_totals(placed, ["feature", day], ["part"], ["value"], {"upto": F.col("n"), "upto_before": F.col("before")})
    gap = F.abs(F.col("upto") / F.col("rows") - F.col("upto_before") / F.col("previous_rows"))
    return (
        totals.join(F.broadcast(following), ["feature", day])
        .groupBy("feature", day, f"previous_{day}", "rows", "previous_rows")
        .agg(F.max(gap).alias("distance"))
    )
