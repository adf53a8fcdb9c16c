"""Backtest of the daily retraining: how well would each day's model have priced that day's new listings?

A least-squares fit needs only sums of products of its inputs. Those of each
day are aggregated once; adding them up day by day gives the fit on all
earlier listings without reading these again.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvartal import schemas as S
from kvartal import session as sess
from kvartal.operators import cleaning as C
from kvartal.operators.ranking import latest_per_key
from kvartal.plans.training import load_keyed_rows

#: Scaled inputs whose smallest eigenvalue lies below this don't determine the coefficients.
SINGULAR = 1e-10
_TERMS = ["_one", *S.FEATURES, S.LABEL]


def least_squares(moments: np.ndarray) -> np.ndarray | None:
    """Intercept and coefficients from the sums of products of (1, features, label); None unless they are unique."""
    n = moments[0, 0]
    if n <= len(S.FEATURES):
        return None
    mean = moments[0, 1:] / n
    spread = moments[1:, 1:] / n - np.outer(mean, mean)
    inputs, scale = spread[:-1, :-1], np.sqrt(np.maximum(np.diag(spread)[:-1], 0))
    if (scale <= 1e-7 * np.sqrt(np.diag(moments)[1:-1] / n)).any():  # a constant feature
        return None
    scaled = inputs / np.outer(scale, scale)
    if np.linalg.eigvalsh(scaled)[0] < SINGULAR:
        return None
    slope = np.linalg.solve(scaled, spread[:-1, -1] / scale) / scale
    return np.r_[mean[-1] - slope @ mean[:-1], slope]


def first_seen_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listing's earliest usable row, with the day on which it was scraped."""
    keyed = load_keyed_rows(spark, tables_dir).select(S.KEY, "snapshot_ts", "source_file", "line_no", *S.TRAINING_COLUMNS)
    usable = C.complete_training_rows(C.filter_training_rows(keyed)).where(F.col("snapshot_ts").isNotNull())
    first = latest_per_key(usable, [S.KEY], [F.asc("snapshot_ts"), F.asc("source_file"), F.asc("line_no")])
    return first.select(F.to_date("snapshot_ts").alias("day"), *[F.col(c).cast("double").alias(c) for c in S.TRAINING_COLUMNS])


def backtest_daily_retraining(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per day: a linear fit on all listings first seen earlier, tested on those first seen that day.

    Metrics are NULL while the earlier listings don't determine the
    coefficients. One row of sums per calendar day reaches the driver.
    """
    sess.configure(spark)
    out_dir = out_dir or sess.run_folder(spark, "backtest_daily_retraining")
    first_seen_listings(spark, tables_dir).write.mode("errorifexists").parquet(f"{out_dir}/first_seen")
    rows = spark.read.parquet(f"{out_dir}/first_seen")

    pairs = [(i, j) for i in range(len(_TERMS)) for j in range(i, len(_TERMS))]
    one = rows.withColumn("_one", F.lit(1.0))
    sums = one.groupBy("day").agg(*[F.sum(F.col(_TERMS[i]) * F.col(_TERMS[j])).alias(f"s{i}{j}") for i, j in pairs])
    earlier, fits = np.zeros((len(_TERMS), len(_TERMS))), []
    for day in sums.orderBy("day").collect():
        fit = least_squares(earlier)
        fits.append((day["day"], int(earlier[0, 0]), None if fit is None else fit.tolist()))
        for i, j in pairs:
            earlier[i, j] += day[f"s{i}{j}"]
            earlier[j, i] = earlier[i, j]

    models = spark.createDataFrame(fits, "day date, train_rows bigint, fit array<double>")
    predicted = F.col("fit")[0]
    for i, f in enumerate(S.FEATURES, 1):
        predicted = predicted + F.col("fit")[i] * F.col(f)
    e = F.col("price") - predicted
    sst = F.var_pop("price") * F.count("price")
    return rows.join(F.broadcast(models), "day").groupBy("day", "train_rows").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        F.when(sst > 0, 1 - F.sum(e * e) / sst).alias("r2"),
    )
