"""Small helpers for adding result columns to a caller's DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Prefix of working columns, which no input is expected to use.
WORK = "__llm_"


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without the columns of these names, in any letter case."""
    taken = {n.lower() for n in names}
    return df.select(*[quoted(c) for c in df.columns if c.lower() not in taken])


def quoted(name: str) -> Column:
    """The column of exactly this name, dots and blanks included."""
    return F.col("`" + name.replace("`", "``") + "`")


def spread(df: DataFrame, struct: str, names: list[str]) -> DataFrame:
    """Replace the working column ``struct`` by its fields."""
    kept = [quoted(c) for c in without(df, struct, *names).columns]
    return df.select(*kept, *[F.col(struct)[n].alias(n) for n in names])
