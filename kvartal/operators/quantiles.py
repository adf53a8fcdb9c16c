"""Exact medians of groups of any size.

Sorting or collecting a whole group would put a large one into a single task.
Instead a quantile sketch of bounded size brackets the middle of each group,
values below the bracket are only counted, and just the few inside it are
ranked.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Share of a group on each side of its middle that the bracket covers; the sketch errs by 1/10,000 of the group.
MARGIN = 0.01


def group_medians(df: DataFrame, keys: Sequence[str], value: str, rows_col: str = "rows", median_col: str = "median") -> DataFrame:
    """Rows and exact median of ``value`` per group; the mean of the middle two for an even count.

    A NULL key is a group of its own. Rows without a value don't count. ``df``
    is read three times, so it should be a stored table.
    """
    named = [F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]
    ids = [f"_k{i}" for i in range(len(keys))]
    rows = df.select(*named, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    bracket = rows.groupBy(*ids).agg(
        F.count(F.lit(1)).alias("_n"), F.percentile_approx("_v", [0.5 - MARGIN, 0.5 + MARGIN], 10_000).alias("_p")
    )
    b = bracket.select(*[F.col(i).alias(f"b{i}") for i in ids], "_n", "_p")
    same = reduce(lambda x, y: x & y, [F.col(i).eqNullSafe(F.col(f"b{i}")) for i in ids])
    placed = rows.join(b, same).select(*ids, "_v", "_n", F.col("_p")[0].alias("_low"), F.col("_p")[1].alias("_high"))
    # One row for all values below the bracket, then one for each distinct value inside it.
    counted = (
        placed.where(F.col("_v") <= F.col("_high"))
        .groupBy(*ids, "_n", F.when(F.col("_v") >= F.col("_low"), F.col("_v")).alias("_v"))
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    upto = F.sum("_c").over(Window.partitionBy(*ids).orderBy(F.asc_nulls_first("_v")))
    ranked = counted.withColumn("_upto", upto)
    lower, upper = F.floor((F.col("_n") + 1) / 2), F.floor(F.col("_n") / 2) + 1

    def at(rank):
        return F.min(F.when((F.col("_upto") >= rank) & F.col("_v").isNotNull(), F.col("_v")))

    return ranked.groupBy(*ids, "_n").agg(((at(lower) + at(upper)) / 2).alias(median_col)).select(
        *[F.col(i).alias(k) for i, k in zip(ids, keys, strict=True)], F.col("_n").alias(rows_col), median_col
    )
