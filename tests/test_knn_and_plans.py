import math
import random

import pytest
from pyspark.sql import functions as F
from kvartal.plans import serving, training
from kvartal.session import configure


def _brute(train, queries, k):
    xs = [t[2:] for t in train]
    cols = list(zip(*xs))
    stats = []
    for c in cols:
        m = sum(c) / len(c)
        sd = math.sqrt(sum((v - m) ** 2 for v in c) / len(c)) or 1.0
        stats.append((m, sd))
    out = {}
    for qid, *q in queries:
        d = []
        for key, price, *x in train:
            d2 = sum(((a - m) / s - (b - m) / s) ** 2 for a, b, (m, s) in zip(q, x, stats))
            d.append((round(d2, 9), key, price, d2))
        d.sort()
        out[qid] = (sum(p for _, _, p, _ in d[:k]) / min(k, len(d)), d[min(k, len(d)) - 1][3], d)
    return out


def _data(spark, seed=3):
    rnd = random.Random(seed)
    # Made-up listings on small integer grids, so ties and identical vectors are common.
    train = [(i, rnd.randint(1, 9) * 1_000_000, rnd.randint(1, 4), rnd.randint(1, 9), rnd.randint(5, 9), float(rnd.randint(20, 40)))
             for i in range(300)]
    train += [(1000 + i, 5_000_000 + i, 2, 3, 9, 30.0) for i in range(40)]
    queries = [(j, rnd.randint(1, 4), rnd.randint(1, 9), rnd.randint(5, 9), float(rnd.randint(20, 40))) for j in range(60)]
    queries.append((999, 2, 3, 9, 30.0))
    queries.append((1001, 1, 1, 5, 5000.0))
    queries += [(1002, 2, 3, 9, 1e12), (1003, 50, 40, 2, 60.0), (1004, 2, -400, 9, 30.0)]
    schema_t = "url_id long, price long, rooms_count int, floor int, floors_count int, total_meters double"
    schema_q = "request_id long, rooms_count int, floor int, floors_count int, total_meters double"
    return train, queries, spark.createDataFrame(train, schema_t), spark.createDataFrame(queries, schema_q)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cap_limits_early_and_sorts_only_chosen_rows(spark, sf001):
    configure(spark)
    capped = training.newest_of_largest_ids(training.load_keyed_rows(spark, sf001))
    capped.collect()
    plan = _plan(capped)
    assert "WindowGroupLimit" in plan
    assert plan.index("WindowGroupLimit") < plan.index("LeftSemi")  # printed from the last step to the first


def test_scoring_is_narrow_and_udf_free(spark, sf001):
    from kvartal.operators import models as MD
    from kvartal.plans.modelling import complete_processed

    configure(spark)
    model = MD.fit_linear(complete_processed(spark, sf001))
    requests = spark.read.parquet(f"{sf001}/price_requests.parquet")
    scored = serving.score(model, requests)
    plan = _plan(scored)
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert scored.count() == requests.count()


def test_filters_reach_the_scan(spark, sf001):
    configure(spark)
    df = spark.read.parquet(f"{sf001}/processed_listings.parquet").where(F.col("price") <= 55_000_000).select("url_id")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(price), LessThanOrEqual(price,55000000)]" in plan
    assert "ReadSchema: struct<url_id:bigint,price:bigint>" in plan


def test_dedup_limits_before_the_exchange_and_prunes_columns(spark, sf001):
    configure(spark)
    df = training.dedup_listings_per_segment(spark, sf001)
    df.collect()
    plan = _plan(df)
    assert "WindowGroupLimit" in plan and "Partial" in plan
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<source_file:string,line_no:int,url:string>" in scan


def test_only_rows_of_chosen_listings_are_shuffled_whole(spark):
    rows = [("1", i % 6, f"1_2025-05-1{i % 3}_12-00.csv", i) for i in range(24)]
    keyed = spark.createDataFrame(rows, "segment string, url_id bigint, source_file string, line_no int")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large for the planner's choice
    try:
        newest = training.newest_of_largest_ids(keyed, 2)
        assert "BroadcastHashJoin" in newest._jdf.queryExecution().executedPlan().toString()
        assert sorted((r.url_id, r.line_no) for r in newest.collect()) == [(4, 22), (5, 23)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
