"""Jobs that use price models saved earlier and fit nothing.

The model store keeps each linear model as one row: its name, intercept and
one coefficient per feature.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from kvartal import schemas as S
from kvartal import session as sess
from kvartal.functions import listing as L
from kvartal.operators import cleaning as C
from kvartal.operators import models as MD
from kvartal.operators.merge import conform_raw
from kvartal.operators.ranking import latest_per_key
from kvartal.plans.reports import CURRENT_LISTINGS_SQL, composed
from kvartal.plans.serving import PARSED_REQUESTS_SQL, PRICE_TEXT_SQL, answers, parsed_requests
from kvartal.plans.training import load_keyed_rows
from kvartal.sources import landing
from kvartal.sources import registry as RG

log = logging.getLogger(__name__)


def linear_price(intercept: Column, coefficient: dict[str, Column]) -> Column:
    """Intercept plus each coefficient times its feature."""
    price = intercept
    for f in S.FEATURES:
        price = price + coefficient[f] * F.col(f)
    return price


def choose_model(models: DataFrame, name: str | None = None) -> Row:
    """The saved model called ``name``, or else the newest version; fails when there is none."""
    if name is None:
        return RG.newest_entry(models)
    found = models.where(F.col("name") == name).first()
    if found is None:
        raise LookupError(f"the model store holds no model called {name!r}")
    return found


def score_requests_with_saved_model(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """Answer every price request with the newest saved model, or with the one called ``model``.

    The model is read once; scoring is one narrow stage over the requests.
    """
    sess.configure(spark)
    chosen = choose_model(landing.read_table(spark, tables_dir, "saved_models"), model)
    log.info("scoring with %s", chosen["name"])
    price = linear_price(F.lit(chosen["intercept"]), {f: F.lit(chosen[f"coef_{f}"]) for f in S.FEATURES})
    checked = parsed_requests(landing.read_table(spark, tables_dir, "price_requests"))
    return answers(checked.withColumn("_raw_price", price))


def preview_model_switch(spark: SparkSession, tables_dir: str, serving_uri: str, candidate_uri: str) -> DataFrame:
    """What the serving model and a candidate, each loaded once from where it was saved, answer to every valid request.

    Returns request_id, serving_price and candidate_price, neither rounded nor clamped.
    """
    sess.configure(spark)
    valid = parsed_requests(landing.read_table(spark, tables_dir, "price_requests")).where("reason is null").select("request_id", *S.FEATURES)
    priced = MD.predict(MD.load_model(serving_uri), valid, output="serving_price")
    return MD.predict(MD.load_model(candidate_uri), priced, output="candidate_price").select("request_id", "serving_price", "candidate_price")


def rank_saved_models(spark: SparkSession, tables_dir: str, model: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Error metrics of every saved model, or of the one called ``model``, on listings the training table doesn't hold.

    Test rows are the newest states of such listings that pass the training
    filters; all models meet the same rows. Only the models' parameters, a few
    numbers each, travel with the job.
    """
    sess.configure(spark)
    out_dir = out_dir or sess.run_folder(spark, "rank_saved_models")
    models = landing.read_table(spark, tables_dir, "saved_models")
    chosen = models.collect() if model is None else [choose_model(models, model)]
    keyed = load_keyed_rows(spark, tables_dir).select(S.KEY, "source_file", "line_no", *S.TRAINING_COLUMNS)
    current = C.complete_training_rows(C.filter_training_rows(latest_per_key(keyed, [S.KEY], L.newest_first())))
    unseen = current.join(landing.read_table(spark, tables_dir, "processed_listings").select(S.KEY), S.KEY, "left_anti")

    store = spark.createDataFrame(chosen, models.schema).select("name")
    parameters = F.array(
        *[
            F.struct(F.lit(m["name"]).alias("name"), F.lit(m["intercept"]).alias("intercept"), *[F.lit(m[f"coef_{f}"]).alias(f"coef_{f}") for f in S.FEATURES])
            for m in chosen
        ]
    )
    predicted = linear_price(F.col("m.intercept"), {f: F.col(f"m.coef_{f}") for f in S.FEATURES})
    y = F.col("price").cast("double")
    errors = unseen.withColumn("m", F.explode(parameters)).select(F.col("m.name").alias("name"), y.alias("y"), (y - predicted).alias("e"))
    sst = F.var_pop("y") * F.count("y")
    metrics = errors.groupBy("name").agg(
        F.count("y").alias("test_rows"),
        F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse"),
        F.avg(F.abs("e")).alias("mae"),
        F.when(sst > 0, 1 - F.sum(F.col("e") * F.col("e")) / sst).alias("r2"),
    )
    best_first = Window.orderBy(F.desc_nulls_last("r2"), "name")
    ranked = store.join(metrics, "name", "left").select(
        "name", F.coalesce("test_rows", F.lit(0).cast("bigint")).alias("test_rows"), "rmse", "mae", "r2", F.row_number().over(best_first).alias("rank")
    )
    ranked.write.mode("errorifexists").parquet(f"{out_dir}/ranking")
    ranked = spark.read.parquet(f"{out_dir}/ranking")
    for r in ranked.where("test_rows > 0").collect():
        log.info("%s: RMSE %.4f, MAE %.4f, R2 %s", r["name"], r["rmse"], r["mae"], None if r["r2"] is None else f"{r['r2']:.4f}")
    return ranked


def top_bargains_per_district(spark: SparkSession, tables_dir: str, model: str | None = None, top: int = 10) -> DataFrame:
    """The ``top`` sale listings of each district asked furthest below what the newest saved model, or the one called ``model``, estimates.

    Districts are compared without outer blanks and in one Unicode form. Ties go to the smaller key.
    """
    sess.configure(spark)
    chosen = choose_model(landing.read_table(spark, tables_dir, "saved_models"), model)
    estimate = linear_price(F.lit(chosen["intercept"]), {f: F.lit(chosen[f"coef_{f}"]) for f in S.FEATURES})
    listings = conform_raw(landing.read_table(spark, tables_dir, "listing_store")).where(L.passes_training_filters()).where(
        "deal_type = 'sale' and price > 0 and floor is not null and floors_count is not null"
    )
    below = listings.withColumn("estimate", estimate).where("price < estimate").withColumn("ratio", F.col("price") / F.col("estimate"))
    named = below.withColumn("district", composed(F.trim("district")))
    order = Window.partitionBy("location", "district").orderBy("ratio", S.KEY)
    ranked = named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("location", "district", "rank", S.KEY, "price", "estimate", "ratio")


# DuckDB statements of the same results, used by the tests as an oracle.
_PRICE_SQL = "m.intercept + m.coef_rooms_count * r.rooms_count + m.coef_floor * r.floor + m.coef_floors_count * r.floors_count + m.coef_total_meters * r.total_meters"

SCORE_REQUESTS_WITH_SAVED_MODEL_SQL = f"""
WITH {PARSED_REQUESTS_SQL},
timed AS (
  SELECT *, CASE
    WHEN regexp_full_match(name, 'best_model_[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}_[0-9]{{2}}-[0-9]{{2}}')
      THEN try_strptime(substr(name, 12), '%Y-%m-%d_%H-%M')
    WHEN regexp_full_match(name, 'model_[0-9]{{8}}_[0-9]{{6}}') THEN try_strptime(substr(name, 7), '%Y%m%d_%H%M%S') END AS ts
  FROM saved_models
), m AS (SELECT * FROM timed WHERE ts IS NOT NULL ORDER BY ts DESC, name DESC LIMIT 1),
scored AS (
  SELECT r.request_id, r.reason, CASE WHEN r.reason IS NULL THEN round_even(({_PRICE_SQL}) * 100, 0) / 100 END AS predicted_price
  FROM checked r, m
), {PRICE_TEXT_SQL}
"""

RANK_SAVED_MODELS_SQL = f"""
WITH {CURRENT_LISTINGS_SQL},
unseen AS (
  SELECT * FROM latest
  WHERE total_meters <= 90 AND NOT isnan(total_meters) AND price <= 55000000 AND rooms_count <> -1
    AND floor IS NOT NULL AND floors_count IS NOT NULL AND url_id NOT IN (SELECT url_id FROM processed_listings)
), errors AS (SELECT m.name, r.price AS y, r.price - ({_PRICE_SQL}) AS e FROM unseen r, saved_models m),
metrics AS (
  SELECT name, count(*) AS test_rows, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
    CASE WHEN var_pop(y) > 0 THEN 1 - sum(e * e) / (var_pop(y) * count(*)) END AS r2
  FROM errors GROUP BY name
)
SELECT name, coalesce(test_rows, 0) AS test_rows, rmse, mae, r2, row_number() OVER (ORDER BY r2 DESC NULLS LAST, name) AS rank
FROM saved_models LEFT JOIN metrics USING (name)
"""

TOP_BARGAINS_PER_DISTRICT_SQL = f"""
WITH timed AS (
  SELECT *, CASE
    WHEN regexp_full_match(name, 'best_model_[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}_[0-9]{{2}}-[0-9]{{2}}')
      THEN try_strptime(substr(name, 12), '%Y-%m-%d_%H-%M')
    WHEN regexp_full_match(name, 'model_[0-9]{{8}}_[0-9]{{6}}') THEN try_strptime(substr(name, 7), '%Y%m%d_%H%M%S') END AS ts
  FROM saved_models
), m AS (SELECT * FROM timed WHERE ts IS NOT NULL ORDER BY ts DESC, name DESC LIMIT 1),
priced AS (
  SELECT location, nfc_normalize(trim(district)) AS district, url_id, price, {_PRICE_SQL} AS estimate FROM listing_store r, m
  WHERE deal_type = 'sale' AND total_meters <= 90 AND NOT isnan(total_meters) AND price > 0 AND price <= 55000000 AND rooms_count <> -1
    AND floor IS NOT NULL AND floors_count IS NOT NULL
)
SELECT location, district, row_number() OVER (PARTITION BY location, district ORDER BY price / estimate, url_id) AS rank,
  url_id, price, estimate, price / estimate AS ratio
FROM priced WHERE price < estimate QUALIFY rank <= 10
"""
