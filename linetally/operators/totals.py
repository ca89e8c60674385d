"""Totals of a group put on each of its rows, without gathering the group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_group_total(rows: DataFrame, key: str, member: str, amount: Column, name: str, parts: int = 64) -> DataFrame:
    """``rows`` with ``name``, the sum of ``amount`` over all rows of the same ``key``.

    Rows of a key are dealt to ``parts`` tasks by ``member``, so one very common key
    does not end in one task.  Its total is joined to those of its parts that hold
    rows; a rare key's total is not repeated for nothing.  Rows without key are dropped.
    """
    # never null, and declared so: the join would filter one use of the rows otherwise, and they would be computed twice
    dealt = rows.withColumn("_part", F.coalesce(F.pmod(F.xxhash64(member), F.lit(parts)).cast("int"), F.lit(0)))
    totals = dealt.groupBy(key).agg(F.sum(amount).alias(name), F.collect_set("_part").alias("_parts"))
    return dealt.join(totals.select(key, name, F.explode("_parts").alias("_part")), [key, "_part"]).drop("_part")
