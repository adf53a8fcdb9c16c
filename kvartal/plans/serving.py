"""Price-request jobs: parsing, validation, monitoring counts, model choice and scoring.

Scoring is one narrow stage over the requests: parse, validate, predict
with a model loaded once, round and format. Rejected requests get
placeholder model inputs and a NULL prediction, so every request is
answered and none is dropped.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvartal import schemas as S
from kvartal import session as sess
from kvartal.functions.price_text import price_text, round_to_kopecks
from kvartal.functions import requests as R
from kvartal.operators import cleaning as C
from kvartal.operators import models as MD
from kvartal.sources import landing
from kvartal.sources import registry as RG
from kvartal.sources import tables as TB


def parsed_requests(requests: DataFrame) -> DataFrame:
    """Requests with the four parsed features and the rejection reason."""
    parsed = R.with_request_features(requests)
    return parsed.withColumn("reason", R.rejection_reason(F.struct(*S.FEATURES)))


def score(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """Answer every request: status, reason, rounded prediction, sign flag and price text."""
    return answers(MD.predict(model, parsed_requests(requests), output="_raw_price"))


def answers(scored: DataFrame) -> DataFrame:
    """The service's answers to checked requests, given the model's ``_raw_price``."""
    ok = F.col("reason").isNull()
    predicted = F.when(ok, round_to_kopecks("_raw_price"))
    return scored.select(
        "request_id",
        R.request_status("reason").alias("status"),
        "reason",
        predicted.alias("predicted_price"),
        F.when(ok, predicted < 0).alias("negative_price"),
        F.when(ok, price_text(predicted)).otherwise(F.lit("error")).alias("result"),
    )


def parse_price_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model's four features parsed from each request body."""
    sess.configure(spark)
    requests = landing.read_table(spark, tables_dir, "price_requests").select("request_id", "body")
    return R.with_request_features(requests).select(
        "request_id", "total_meters", "rooms_count", "floors_count", "floor"
    )


def validate_price_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's status ('ok' or 'error') and rejection reason."""
    sess.configure(spark)
    requests = landing.read_table(spark, tables_dir, "price_requests")
    checked = parsed_requests(requests)
    return checked.select("request_id", R.request_status("reason").alias("status"), "reason")


def outcome_counts(requests: DataFrame) -> DataFrame:
    """Requests and distinct users per day of ``received_at`` and outcome."""
    checked = parsed_requests(requests)
    return checked.groupBy(
        F.to_date("received_at").alias("day"), R.request_outcome("reason").alias("outcome")
    ).agg(F.count(F.lit(1)).alias("requests"), F.countDistinct("user_name").alias("users"))


def request_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and outcome (ok or rejection reason): requests and distinct users."""
    sess.configure(spark)
    return outcome_counts(landing.read_table(spark, tables_dir, "price_requests"))


def latest_registered_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest versioned model of the registry; fails when there is none."""
    sess.configure(spark)
    return RG.latest_version(landing.read_table(spark, tables_dir, "model_registry"))


def registered_model_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every registry entry with its naming style, version time and the serving flag."""
    sess.configure(spark)
    flagged = RG.flag_latest(landing.read_table(spark, tables_dir, "model_registry"))
    return flagged.select("name", "style", "version_ts", "is_latest")


def publish_linear_model(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    saved_at: _dt.datetime | None = None,
    models_uri: str | None = None,
) -> tuple[PipelineModel, str, str]:
    """Fit the linear model on complete processed rows, save it under a versioned name and register it.

    The model goes below ``models_uri`` (any Hadoop URI; default
    ``out_dir/models``). The registry is a copy of the given
    ``model_registry`` with the new model, written at once below ``out_dir``. The
    model's name is later than all versions in both, even ones from the future.
    Returns the fitted model, its name and the registry path.
    """
    processed = landing.read_table(spark, tables_dir, "processed_listings")
    model = MD.fit_linear(C.complete_training_rows(processed))
    given, models_uri = landing.read_table(spark, tables_dir, "model_registry"), (models_uri or f"{out_dir}/models").rstrip("/")
    newest = RG.parse_versions(TB.latest_or(spark, f"{out_dir}/registry", given)).where("version_ts is not null").orderBy(F.desc("version_ts")).select("name").limit(1).collect()
    name = RG.later_name([*[r["name"] for r in newest], *RG.saved_names(spark, models_uri)], "minute", saved_at)
    uri = MD.save_model(model, f"{models_uri}/{name}")
    return model, name, RG.register(spark, f"{out_dir}/registry", given, name, uri)


def score_price_requests(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate and answer every price request with the newest registered linear model.

    The model is fitted on the processed table and published first; the
    newest version is then chosen and loaded once for the whole job.
    """
    sess.configure(spark)
    out_dir = out_dir or sess.run_folder(spark, "score_price_requests")
    _, _, registry = publish_linear_model(spark, tables_dir, out_dir)
    chosen = RG.latest_version(spark.read.parquet(registry)).first()
    model = MD.load_model(chosen["uri"])
    return score(model, landing.read_table(spark, tables_dir, "price_requests"))


# DuckDB statements of the same results, used by the tests as an oracle.
PARSED_REQUESTS_SQL = r"""
parsed AS (
  SELECT request_id, received_at, user_name, body,
    CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN 1 ELSE 0 END AS is_obj
  FROM price_requests
), fields AS (
  SELECT request_id, received_at, user_name,
    CASE WHEN is_obj = 1 THEN regexp_replace(json_extract_string(body, '$.area'), '^\s+|\s+$', '', 'g') END AS a,
    CASE WHEN is_obj = 1 THEN regexp_replace(json_extract_string(body, '$.rooms'), '^\s+|\s+$', '', 'g') END AS r,
    CASE WHEN is_obj = 1 THEN regexp_replace(json_extract_string(body, '$.total_floors'), '^\s+|\s+$', '', 'g') END AS t,
    CASE WHEN is_obj = 1 THEN regexp_replace(json_extract_string(body, '$.floor'), '^\s+|\s+$', '', 'g') END AS f
  FROM parsed
), nums AS (
  SELECT request_id, received_at, user_name,
    CASE WHEN regexp_full_match(a, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(a AS DOUBLE) END AS total_meters,
    CASE WHEN regexp_full_match(r, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(r AS DOUBLE) END AS rooms_count,
    CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t AS DOUBLE) END AS floors_count,
    CASE WHEN regexp_full_match(f, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f AS DOUBLE) END AS floor
  FROM fields
), finite AS (
  SELECT request_id, received_at, user_name,
    CASE WHEN isfinite(total_meters) THEN total_meters END AS total_meters,
    CASE WHEN isfinite(rooms_count) THEN rooms_count END AS rooms_count,
    CASE WHEN isfinite(floors_count) THEN floors_count END AS floors_count,
    CASE WHEN isfinite(floor) THEN floor END AS floor
  FROM nums
), checked AS (
  SELECT *, CASE
    WHEN total_meters IS NULL OR rooms_count IS NULL OR floors_count IS NULL OR floor IS NULL THEN 'malformed'
    WHEN floors_count < floor THEN 'floor_above_building'
    WHEN total_meters < 0 THEN 'negative_area' END AS reason
  FROM finite
)"""

PARSE_PRICE_REQUESTS_SQL = f"""
WITH {PARSED_REQUESTS_SQL}
SELECT request_id, total_meters, rooms_count, floors_count, floor FROM checked
"""

VALIDATE_PRICE_REQUESTS_SQL = f"""
WITH {PARSED_REQUESTS_SQL}
SELECT request_id, CASE WHEN reason IS NULL THEN 'ok' ELSE 'error' END AS status, reason FROM checked
"""

REQUEST_OUTCOME_COUNTS_SQL = f"""
WITH {PARSED_REQUESTS_SQL}
SELECT CAST(received_at AS DATE) AS day, coalesce(reason, 'ok') AS outcome, count(*) AS requests,
       count(DISTINCT user_name) AS users
FROM checked GROUP BY ALL
"""

_VERSIONS_SQL = r"""
versions AS (
  SELECT name, uri,
    CASE WHEN regexp_full_match(name, 'best_model_[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}')
           AND try_strptime(substr(name, 12), '%Y-%m-%d_%H-%M') IS NOT NULL THEN 'minute'
         WHEN regexp_full_match(name, 'model_[0-9]{8}_[0-9]{6}')
           AND try_strptime(substr(name, 7), '%Y%m%d_%H%M%S') IS NOT NULL THEN 'second' END AS style
  FROM model_registry
), parsed AS (
  SELECT name, uri, style,
    CASE style WHEN 'minute' THEN try_strptime(substr(name, 12), '%Y-%m-%d_%H-%M')
               WHEN 'second' THEN try_strptime(substr(name, 7), '%Y%m%d_%H%M%S') END AS version_ts
  FROM versions
)"""

LATEST_REGISTERED_MODEL_SQL = f"""
WITH {_VERSIONS_SQL}
SELECT name, uri, version_ts FROM parsed WHERE version_ts IS NOT NULL
ORDER BY version_ts DESC, name DESC LIMIT 1
"""

REGISTERED_MODEL_VERSIONS_SQL = f"""
WITH {_VERSIONS_SQL},
top AS (SELECT name FROM parsed WHERE version_ts IS NOT NULL ORDER BY version_ts DESC, name DESC LIMIT 1)
SELECT name, style, version_ts, name IN (SELECT name FROM top) AS is_latest FROM parsed
"""


# From ``scored`` (request_id, reason, predicted_price) to the full answers.
PRICE_TEXT_SQL = """parts AS (
  SELECT *, CAST(round_even(predicted_price * 100, 0) AS BIGINT) AS kop FROM scored
), split AS (
  SELECT *, CAST(floor(kop / 100000000.0) AS BIGINT) AS m,
    CAST(floor((((kop % 100000000) + 100000000) % 100000000) / 100000.0) AS BIGINT) AS t,
    ((kop % 100000) + 100000) % 100000 AS rk
  FROM parts
)
SELECT request_id, CASE WHEN reason IS NULL THEN 'ok' ELSE 'error' END AS status, reason, predicted_price,
  CASE WHEN reason IS NULL THEN predicted_price < 0 END AS negative_price,
  CASE WHEN reason IS NOT NULL THEN 'error' ELSE concat_ws(' ',
    CASE WHEN m > 0 THEN m || ' млн' END,
    CASE WHEN t > 0 THEN t || ' тыс' END,
    CASE WHEN rk > 0 OR kop = 0 THEN
      (rk // 100) || '.' || CASE WHEN rk % 100 = 0 THEN '0'
                                 WHEN rk % 10 = 0 THEN CAST((rk % 100) // 10 AS VARCHAR)
                                 ELSE lpad(CAST(rk % 100 AS VARCHAR), 2, '0') END || ' руб' END) END AS result
FROM split"""


def _score_sql() -> str:
    from kvartal.plans.modelling import COMPLETE_PROCESSED_SQL, _least_squares_sql

    prediction = "c.intercept + c.x0 * q.rooms_count + c.x1 * q.floor + c.x2 * q.floors_count + c.x3 * q.total_meters"
    return f"""
WITH {PARSED_REQUESTS_SQL},
{COMPLETE_PROCESSED_SQL},
{_least_squares_sql("complete")},
scored AS (
  SELECT q.request_id, q.reason,
    CASE WHEN q.reason IS NULL THEN round_even(({prediction}) * 100, 0) / 100 END AS predicted_price
  FROM checked q, coef c
), {PRICE_TEXT_SQL}
"""


# The scoring statement recomputes the least-squares fit, which agrees with
# MLlib's to about ten significant digits, so the tests compare its prices
# to the kopeck with a tolerance and its texts only where prices agree exactly.
SCORE_PRICE_REQUESTS_SQL = _score_sql()
