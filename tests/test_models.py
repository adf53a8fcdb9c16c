"""Price models: the backtest against a fit per day, medians, saved models by name, tree models and their ranking."""

import datetime as dt
import shutil
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from kvartal import schemas as S
from kvartal.operators import models
from kvartal.operators.quantiles import group_medians
from kvartal.plans import backtest, modelling, saved_models, serving
from kvartal.sources import registry, tables
from kvartal.streaming import requests


def test_backtest_equals_a_separate_fit_for_each_day(spark, odd):
    got = {r["day"]: r for r in backtest.backtest_daily_retraining(spark, odd).collect()}
    rows = backtest.first_seen_listings(spark, odd).toPandas()
    assert set(got) == set(rows["day"])
    fitted = 0
    for day, r in got.items():
        earlier, own = rows[rows["day"] < day], rows[rows["day"] == day]
        assert (r["train_rows"], r["test_rows"]) == (len(earlier), len(own))
        x = np.column_stack([np.ones(len(earlier)), earlier[S.FEATURES]])
        if len(earlier) < 5 or np.linalg.matrix_rank(x) < 5:
            assert r["rmse"] is r["mae"] is r["r2"] is None
            continue
        fitted += 1
        coefficients = np.linalg.lstsq(x, earlier["price"], rcond=None)[0]
        e = own["price"] - np.column_stack([np.ones(len(own)), own[S.FEATURES]]) @ coefficients
        assert r["rmse"] == pytest.approx(np.sqrt((e**2).mean()), rel=1e-6)
        assert r["mae"] == pytest.approx(e.abs().mean(), rel=1e-6)
    assert fitted > 10


@pytest.mark.parametrize("n", [1, 2, 3, 4, 101, 30_000])
def test_group_medians_are_exact(spark, n):
    values = [float((i * 7919) % (n + 3) // 2) for i in range(n)]
    df = spark.createDataFrame([(None, v) for v in values] + [("a", 1.0), ("a", None)], "k string, v double").repartition(3)
    got = {r["k"]: (r["rows"], r["median"]) for r in group_medians(df, ["k"], "v").collect()}
    assert got == {None: (n, statistics.median(values)), "a": (1, 1.0)}


def test_a_given_saved_model_is_used(spark, odd):
    name = spark.read.parquet(f"{odd}/saved_models.parquet").agg(F.min("name")).first()[0]
    assert [r["name"] for r in saved_models.rank_saved_models(spark, odd, model=name).collect()] == [name]
    n = spark.read.parquet(f"{odd}/price_requests.parquet").count()
    assert saved_models.score_requests_with_saved_model(spark, odd, model=name).count() == n
    with pytest.raises(LookupError):
        saved_models.score_requests_with_saved_model(spark, odd, model="no such model")


def test_tree_models_beat_the_mean_price(spark, odd):
    forest = modelling.fit_random_forest_price_model(spark, odd, num_trees=5, max_depth=5)
    boosted = modelling.fit_boosted_price_model(spark, odd, max_iter=5)
    for scored in (forest, boosted):
        train = scored.where("split = 'train'")
        mean = train.agg(F.avg("price")).first()[0]
        e = train.agg(F.avg((F.col("price") - F.col("predicted_price")) ** 2), F.avg((F.col("price") - mean) ** 2)).first()
        assert e[0] < e[1]


@pytest.mark.parametrize("compare", [modelling.compare_price_models, modelling.compare_price_models_at_scale])
def test_models_are_ranked_by_r2(spark, odd, compare):
    board = compare(spark, odd, num_trees=3, max_depth=4, boosting_stages=3).orderBy("rank").toPandas()
    assert set(board["model"]) == {"linear", "random_forest", "gradient_boosting", "knn"}
    assert board["rank"].tolist() == [1, 2, 3, 4] and board["r2"].is_monotonic_decreasing


def test_boosting_runs_no_tasks_for_empty_partitions(spark, odd, monkeypatch):
    parts = []
    fit = modelling.MD.fit_gradient_boosting
    monkeypatch.setattr(modelling.MD, "fit_gradient_boosting", lambda train, **o: parts.append(train.rdd.getNumPartitions()) or fit(train, **o))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        modelling.compare_price_models_at_scale(spark, odd, num_trees=1, max_depth=2, boosting_stages=1)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(parts) == 1 and parts[0] <= spark.sparkContext.defaultParallelism


def test_a_new_version_is_later_than_all_saved_ones():
    now = dt.datetime(2026, 5, 1, 12, 30, 15)
    assert registry.later_name([], "minute", now) == "best_model_2026-05-01_12-30"
    names = ["tmp", "best_model_2031-12-31_23-59", "model_20301231_235959", "best_model_2040-13-01_00-00", "Model_20500101_000000"]
    assert registry.later_name(names, "minute", now) == "best_model_2032-01-01_00-00"
    assert registry.later_name(names, "second", now) == "model_20311231_235901"
    assert registry.later_name(["model_20260501_123015"], "minute", now) == "best_model_2026-05-01_12-31"
    assert registry.later_name(["best_model_2026-05-01_12-30"], "second", now) == "model_20260501_123015"


def test_the_saved_model_serves_beside_one_from_the_future(spark, odd, scratch):
    """The made-up registry entry of 2031 names a model that doesn't exist."""
    for name in ["processed_listings", "price_requests"]:
        shutil.copyfile(f"{odd}/{name}.parquet", f"{scratch}/{name}.parquet")
    future = [("best_model_2031-01-01_00-00", "/nowhere", 1, dt.datetime(2026, 1, 1))]
    given = spark.read.parquet(f"{odd}/model_registry.parquet")
    given.unionByName(spark.createDataFrame(future, registry.REGISTRY_SCHEMA).select(given.columns)).write.parquet(f"{scratch}/model_registry.parquet")
    want = sorted(map(tuple, serving.score_price_requests(spark, odd).collect()))
    assert sorted(map(tuple, serving.score_price_requests(spark, scratch).collect())) == want
    assert sorted(map(tuple, requests.score_request_stream(spark, scratch).collect())) == want
    out = f"{scratch}/out"
    for version in ("01", "02"):  # publishing again gives a later version
        assert modelling.publish_price_model(spark, scratch, out).where("predicted_price is not null").count() > 0
        assert registry.newest_entry(tables.read_latest(spark, f"{out}/registry"))["name"] == f"best_model_2031-01-01_00-{version}"


def test_evaluation_of_a_given_model_fits_nothing(spark, odd, scratch, monkeypatch):
    model, _, _ = serving.publish_linear_model(spark, odd, scratch)
    uri = registry.newest_entry(tables.read_latest(spark, f"{scratch}/registry"))["uri"]
    monkeypatch.setattr(models, "fit_linear", None)
    scored = modelling.evaluate_model(spark, odd, uri).toPandas()
    lr = model.stages[-1]
    rows = modelling.complete_processed(spark, odd).toPandas().merge(scored, on="url_id")
    assert len(rows) == len(scored) and (scored["split"] == "test").sum() == -(-len(scored) // 5)
    np.testing.assert_allclose(rows["predicted_price"], rows[S.FEATURES].to_numpy(float) @ lr.coefficients.toArray() + lr.intercept, rtol=1e-9)
