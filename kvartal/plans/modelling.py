"""Model jobs: split, scaling, fitting, evaluation, comparison and publishing.

Rows are the complete processed rows (four features and price present).
The split hashes the key with the seed, so every job that recomputes it gets
the same membership. Fits aggregate on the executors; only coefficients,
tree ensembles and metrics reach the driver.
"""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kvartal import schemas as S
from kvartal import session as sess
from kvartal.operators import cleaning as C
from kvartal.operators import metrics as MT
from kvartal.operators import models as MD
from kvartal.operators.knn import knn_regress
from kvartal.operators.scaling import fit_scaler, standard_scale
from kvartal.operators.split import split_train_test as _split
from kvartal.sources import landing
from kvartal.sources import registry as RG

log = logging.getLogger(__name__)


def complete_processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed rows with all four features and the price present."""
    processed = landing.read_table(spark, tables_dir, "processed_listings").select(S.KEY, *S.TRAINING_COLUMNS)
    return C.complete_training_rows(processed)


def _split_rows(df: DataFrame, keys=(S.KEY,)) -> DataFrame:
    """Cache the rows (the split reads them twice) and add the split column."""
    return _split(df.cache(), keys=list(keys))


def _new_model_uri(spark: SparkSession, out_dir: str) -> str:
    """Where a job saves its next model: a name later than those of all models that it has saved before."""
    return f"{out_dir}/models/{RG.later_name(RG.saved_names(spark, f'{out_dir}/models'))}"


def split_train_test(spark: SparkSession, tables_dir: str, test_size: float = S.TEST_SIZE, seed: int = S.SEED) -> DataFrame:
    """Each complete processed row's part: exactly ceil(test_size * n) rows are 'test'."""
    sess.configure(spark)
    rows = complete_processed(spark, tables_dir).select(S.KEY).cache()
    return _split(rows, keys=[S.KEY], test_size=test_size, seed=seed, exact=True)


def standard_scale_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Z-scores of the four features with the rows' own mean and population deviation."""
    sess.configure(spark)
    rows = complete_processed(spark, tables_dir)
    stats = fit_scaler(rows)
    return standard_scale(rows, stats).select(S.KEY, *[f"z_{f}" for f in S.FEATURES])


def fit_linear_price_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intercept and coefficients of least squares over all complete processed rows."""
    sess.configure(spark)
    model = MD.fit_linear(complete_processed(spark, tables_dir))
    return MD.linear_terms(spark, model)


def _predictions(model: PipelineModel, split_rows: DataFrame) -> DataFrame:
    return MD.predict(model, split_rows).select(S.KEY, "split", "price", "predicted_price")


def train_and_evaluate(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit on the train part, save as ``best_model_<minute>``, score both parts, log test metrics."""
    sess.configure(spark)
    out_dir = out_dir or sess.run_folder(spark, "train_and_evaluate")
    rows = _split_rows(complete_processed(spark, tables_dir))
    status, _ = MT.check_training_size(rows)
    if status == "empty":
        return rows.select(S.KEY, "split", "price", F.lit(None).cast("double").alias("predicted_price"))
    model = MD.fit_linear(rows.where(F.col("split") == "train"))
    MD.save_model(model, _new_model_uri(spark, out_dir))
    scored = _predictions(model, rows)
    path = f"{out_dir}/predictions"
    scored.write.mode("errorifexists").parquet(path)
    scored = spark.read.parquet(path)
    test = MT.regression_metrics(scored.where(F.col("split") == "test")).first()
    if test is not None:
        MT.log_metrics(test.asDict(), digits=4)
    return scored


def evaluate_model(spark: SparkSession, tables_dir: str, model_uri: str) -> DataFrame:
    """Price every complete processed row with the model saved at ``model_uri``; nothing is fitted.

    Rows are split as in training, so that the errors of the test part, which are logged, are those
    on rows that a model trained on the same table hasn't seen.
    """
    sess.configure(spark)
    scored = _predictions(MD.load_model(model_uri), _split(complete_processed(spark, tables_dir), keys=[S.KEY]))
    test = MT.regression_metrics(scored.where(F.col("split") == "test")).first()
    if test is not None:
        MT.log_metrics(test.asDict(), digits=4)
    return scored


def evaluate_saved_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit on the train part and save the model, then evaluate what was saved on the test part."""
    sess.configure(spark)
    out_dir = out_dir or sess.run_folder(spark, "evaluate_saved_model")
    train = _split(complete_processed(spark, tables_dir), keys=[S.KEY]).where(F.col("split") == "train")
    uri = MD.save_model(MD.fit_linear(train), _new_model_uri(spark, out_dir))
    test = evaluate_model(spark, tables_dir, uri).where(F.col("split") == "test")
    return MT.regression_metrics(test).select(F.col("rows").alias("test_rows"), "rmse", "mae", "r2")


def train_from_table(
    spark: SparkSession, processed: DataFrame, models_dir: str, style: str = "second"
) -> DataFrame | None:
    """Size check, split, fit on train, save ``model_<second>``; per part rows and R² (3 decimals).

    Returns None when there is nothing to train on.
    """
    features_present = processed.select(S.KEY, *S.TRAINING_COLUMNS)
    rows = C.complete_training_rows(features_present).cache()
    status, n = MT.check_training_size(rows)
    left_out = features_present.count() - n
    if left_out:
        log.info("%d rows left out for a missing feature", left_out)
    if status == "empty":
        return None
    split_rows = _split(rows, keys=[S.KEY])
    model = MD.fit_linear(split_rows.where(F.col("split") == "train"))
    MD.save_model(model, f"{models_dir}/{RG.later_name(RG.saved_names(spark, models_dir), style)}")
    per_part = MT.regression_metrics(MD.predict(model, split_rows), by=["split"]).select(
        "split", "rows", F.round("r2", 3).alias("r2")
    )
    for r in per_part.collect():
        log.info("%s R2: %s", r["split"], r["r2"])
    return per_part


def train_price_model_from_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train from the processed table; rows and R² per part ('train', 'test'); empty when no rows."""
    sess.configure(spark)
    out_dir = out_dir or sess.run_folder(spark, "train_price_model_from_table")
    processed = landing.read_table(spark, tables_dir, "processed_listings")
    result = train_from_table(spark, processed, f"{out_dir}/models", style="second")
    if result is None:
        return spark.createDataFrame([], "split string, rows bigint, r2 double")
    return result


def regression_metrics_by_rooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on all complete rows; error metrics per room count."""
    sess.configure(spark)
    rows = complete_processed(spark, tables_dir).cache()
    model = MD.fit_linear(rows)
    return MT.regression_metrics(MD.predict(model, rows), by=["rooms_count"])


def batch_lifecycle_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Training table from snapshots, seeded split by (segment, url_id), linear fit, held-out metrics."""
    from kvartal.plans.training import build_training_set

    sess.configure(spark)
    out_dir = out_dir or sess.run_folder(spark, "batch_lifecycle_run")
    table = build_training_set(spark, tables_dir, out_dir=f"{out_dir}/training_set")
    rows = _split(C.complete_training_rows(table).cache(), keys=["segment", S.KEY])
    model = MD.fit_linear(rows.where(F.col("split") == "train"))
    MD.save_model(model, _new_model_uri(spark, out_dir))
    test = MT.regression_metrics(MD.predict(model, rows.where(F.col("split") == "test")))
    train_rows = rows.where(F.col("split") == "train").count()
    result = test.select(
        F.lit(train_rows).cast("bigint").alias("train_rows"), F.col("rows").alias("test_rows"), "rmse", "mae", "r2"
    )
    MT.log_metrics(result.first().asDict(), digits=4)
    return result


def fit_random_forest_price_model(
    spark: SparkSession, tables_dir: str, num_trees: int = 100, max_depth: int = 10
) -> DataFrame:
    """Random forest fitted on the train part; predictions for every complete row."""
    sess.configure(spark)
    rows = _split_rows(complete_processed(spark, tables_dir))
    model = MD.fit_random_forest(rows.where(F.col("split") == "train"), num_trees=num_trees, max_depth=max_depth)
    return _predictions(model, rows)


def fit_boosted_price_model(spark: SparkSession, tables_dir: str, max_iter: int = 100) -> DataFrame:
    """Gradient-boosted trees fitted on the train part; predictions for every complete row."""
    sess.configure(spark)
    rows = _split_rows(complete_processed(spark, tables_dir))
    model = MD.fit_gradient_boosting(rows.where(F.col("split") == "train"), max_iter=max_iter)
    return _predictions(model, rows)


def valid_requests(spark: SparkSession, tables_dir: str, work_dir: str) -> DataFrame:
    """Requests that pass validation, with the four parsed features.

    The parsed requests are written to ``work_dir`` first: a filter on the
    validation result would otherwise be pushed below the parsing and repeat
    the JSON parse for every reference to a parsed field.
    """
    from kvartal.plans.serving import parsed_requests

    requests = landing.read_table(spark, tables_dir, "price_requests")
    path = f"{work_dir}/parsed_requests"
    parsed_requests(requests).select("request_id", "reason", *S.FEATURES).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).where(F.col("reason").isNull()).select("request_id", *S.FEATURES)


def knn_price_estimate(spark: SparkSession, tables_dir: str, k: int = 5, out_dir: str | None = None) -> DataFrame:
    """Mean price of the k nearest complete processed rows of every valid request (exact)."""
    sess.configure(spark)
    out_dir = out_dir or sess.run_folder(spark, "knn_price_estimate")
    queries = valid_requests(spark, tables_dir, out_dir)
    return knn_regress(complete_processed(spark, tables_dir), queries, k=k, work_dir=f"{out_dir}/search")


def approx_knn_price_estimate(
    spark: SparkSession, tables_dir: str, k: int = 5, slack: float = 1.1, out_dir: str | None = None
) -> DataFrame:
    """As ``knn_price_estimate`` but each neighbour may be up to ``slack`` times the true k-th distance."""
    sess.configure(spark)
    out_dir = out_dir or sess.run_folder(spark, "approx_knn_price_estimate")
    queries = valid_requests(spark, tables_dir, out_dir)
    return knn_regress(
        complete_processed(spark, tables_dir), queries, k=k, slack=slack, work_dir=f"{out_dir}/search"
    )


def rank_models(
    spark: SparkSession, rows: DataFrame, key: str, out_dir: str, num_trees: int, max_depth: int, boosting_stages: int
) -> DataFrame:
    """Fit linear, random-forest, boosted and 5-NN models on one split of ``rows``; rank them by test R².

    ``rows`` are complete and have a unique ``key``. Only the linear model is
    saved as the best model.
    """
    rows = _split_rows(rows, keys=(key,))
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    linear = MD.fit_linear(train)
    MD.save_model(linear, _new_model_uri(spark, out_dir))
    fitted = {
        "linear": linear,
        "random_forest": MD.fit_random_forest(train, num_trees=num_trees, max_depth=max_depth),
        "gradient_boosting": MD.fit_gradient_boosting(train, max_iter=boosting_stages),
    }
    parts = [
        MD.predict(m, test).select(F.lit(name).alias("model"), "price", "predicted_price") for name, m in fitted.items()
    ]
    knn = knn_regress(
        train, test.withColumnRenamed(key, "_test_key"), train_key=key, query_key="_test_key", work_dir=f"{out_dir}/knn"
    )
    parts.append(
        test.join(knn.withColumnRenamed("_test_key", key).hint("merge"), key).select(
            F.lit("knn").alias("model"), "price", F.col("knn_price").alias("predicted_price")
        )
    )
    scored = parts[0]
    for p in parts[1:]:
        scored = scored.unionByName(p)
    best_first = Window.orderBy(F.desc_nulls_last("r2"), F.asc("model"))
    board = MT.regression_metrics(scored, by=["model"]).select(
        "model",
        F.lit(train.count()).cast("bigint").alias("train_rows"),
        F.col("rows").alias("test_rows"),
        "mae",
        "mse",
        "rmse",
        "r2",
        F.row_number().over(best_first).cast("int").alias("rank"),
    )
    board.write.mode("errorifexists").parquet(f"{out_dir}/ranking")
    rows.unpersist()
    return spark.read.parquet(f"{out_dir}/ranking")


def compare_price_models(
    spark: SparkSession,
    tables_dir: str,
    num_trees: int = 100,
    max_depth: int = 10,
    boosting_stages: int = 100,
    out_dir: str | None = None,
) -> DataFrame:
    """Rank the four price models, fitted and tested on the processed table (see ``rank_models``)."""
    sess.configure(spark)
    out_dir = out_dir or sess.run_folder(spark, "compare_price_models")
    board = rank_models(spark, complete_processed(spark, tables_dir), S.KEY, out_dir, num_trees, max_depth, boosting_stages)
    return board.drop("train_rows", "test_rows")


def compare_price_models_at_scale(
    spark: SparkSession,
    tables_dir: str,
    num_trees: int = 100,
    max_depth: int = 10,
    boosting_stages: int = 100,
    out_dir: str | None = None,
) -> DataFrame:
    """Rank the four price models on all landed listings, without the per-segment cap (see ``rank_models``)."""
    from kvartal.plans.training import dedup_per_segment, load_keyed_rows

    sess.configure(spark)
    out_dir = out_dir or sess.run_folder(spark, "compare_price_models_at_scale")
    keyed = load_keyed_rows(spark, tables_dir).where(F.col("segment").isin(S.TRAINING_SEGMENTS))
    narrow = keyed.select("segment", S.KEY, "source_file", "line_no", *S.TRAINING_COLUMNS)
    usable = C.complete_training_rows(C.filter_training_rows(dedup_per_segment(narrow)))
    # Boosting runs hundreds of stages over these rows, and the driver remembers every task. Cached
    # after a shuffle they would keep all its partitions; read back, they have as many as their size needs.
    path = f"{out_dir}/listings"
    usable.select(F.concat_ws(":", "segment", S.KEY).alias("listing"), *S.TRAINING_COLUMNS).write.mode("errorifexists").parquet(path)
    return rank_models(spark, spark.read.parquet(path), "listing", out_dir, num_trees, max_depth, boosting_stages)


def publish_price_model(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, models_uri: str | None = None
) -> DataFrame:
    """Fit on all complete rows, save under ``best_model_<minute>``, register, reload and score every row.

    ``models_uri`` is where models are saved (a local path, HDFS or an object
    store); by default the job's run folder.
    """
    from kvartal.plans.serving import publish_linear_model

    sess.configure(spark)
    out_dir = out_dir or sess.run_folder(spark, "publish_price_model")
    _, _, registry_path = publish_linear_model(spark, tables_dir, out_dir, models_uri=models_uri)
    newest = RG.latest_version(spark.read.parquet(registry_path)).first()
    reloaded = MD.load_model(newest["uri"])
    processed = landing.read_table(spark, tables_dir, "processed_listings")
    return MD.predict(reloaded, processed).select(S.KEY, "predicted_price")


# DuckDB statements of the same results, used by the tests as an oracle.
COMPLETE_PROCESSED_SQL = """
complete AS (
  SELECT url_id, rooms_count, floor, floors_count, total_meters, price FROM processed_listings
  WHERE rooms_count IS NOT NULL AND floor IS NOT NULL AND floors_count IS NOT NULL
    AND total_meters IS NOT NULL AND NOT isnan(total_meters) AND price IS NOT NULL
)"""

SPLIT_SQL = """
hashed AS (
  SELECT *, CAST(('0x' || substr(md5('42:' || CAST(url_id AS VARCHAR)), 1, 8)) AS BIGINT) AS h FROM complete
), split AS (
  SELECT * EXCLUDE (h),
    CASE WHEN row_number() OVER (ORDER BY h, url_id) <= ceil(0.2 * count(*) OVER ()) THEN 'test' ELSE 'train' END
      AS split
  FROM hashed
)"""


def _least_squares_sql(source: str, features: list[str] = S.FEATURES, label: str = S.LABEL) -> str:
    """CTEs ending in ``coef`` (x0..x{k-1}, intercept): least squares by elimination on centred moments."""
    n = len(features)
    cols = [f"a{i}{j}" for i in range(n) for j in range(n)] + [f"b{i}" for i in range(n)]
    first = ", ".join(
        [f"covar_pop({features[i]}, {features[j]}) AS a{i}{j}" for i in range(n) for j in range(n)]
        + [f"covar_pop({features[i]}, {label}) AS b{i}" for i in range(n)]
        + [f"avg({features[i]}) AS m{i}" for i in range(n)]
        + [f"avg({label}) AS my"]
    )
    ctes = [f"e0 AS (SELECT {first} FROM {source})"]
    for k in range(n - 1):
        exprs = []
        for c in cols:
            if c.startswith("a"):
                i, j = int(c[1]), int(c[2])
                if i > k and j >= k:
                    exprs.append(f"a{i}{j} - a{i}{k} / a{k}{k} * a{k}{j} AS a{i}{j}")
                    continue
            else:
                i = int(c[1])
                if i > k:
                    exprs.append(f"b{i} - a{i}{k} / a{k}{k} * b{k} AS b{i}")
                    continue
            exprs.append(c)
        exprs += [f"m{i}" for i in range(n)] + ["my"]
        ctes.append(f"e{k + 1} AS (SELECT {', '.join(exprs)} FROM e{k})")
    last = f"e{n - 1}"
    xs = {}
    for i in reversed(range(n)):
        rest = " ".join(f"- a{i}{j} * ({xs[j]})" for j in range(i + 1, n))
        xs[i] = f"(b{i} {rest}) / a{i}{i}"
    solve = ", ".join(f"{xs[i]} AS x{i}" for i in range(n)) + ", m0, m1, m2, m3, my"
    ctes.append(f"sol AS (SELECT {solve} FROM {last})")
    intercept = "my - " + " - ".join(f"x{i} * m{i}" for i in range(n))
    ctes.append(f"coef AS (SELECT x0, x1, x2, x3, {intercept} AS intercept FROM sol)")
    return ",\n".join(ctes)


_PREDICTION = "c.intercept + c.x0 * r.rooms_count + c.x1 * r.floor + c.x2 * r.floors_count + c.x3 * r.total_meters"

FIT_LINEAR_PRICE_MODEL_SQL = f"""
WITH {COMPLETE_PROCESSED_SQL},
{_least_squares_sql("complete")}
SELECT * FROM (
  SELECT 'intercept' AS term, intercept AS coefficient FROM coef
  UNION ALL SELECT 'rooms_count', x0 FROM coef
  UNION ALL SELECT 'floor', x1 FROM coef
  UNION ALL SELECT 'floors_count', x2 FROM coef
  UNION ALL SELECT 'total_meters', x3 FROM coef)
"""

SPLIT_TRAIN_TEST_SQL = f"""
WITH {COMPLETE_PROCESSED_SQL},
{SPLIT_SQL}
SELECT url_id, split FROM split
"""

STANDARD_SCALE_FEATURES_SQL = f"""
WITH {COMPLETE_PROCESSED_SQL},
st AS (SELECT avg(rooms_count) AS m0, avg(floor) AS m1, avg(floors_count) AS m2, avg(total_meters) AS m3,
  coalesce(nullif(stddev_pop(rooms_count), 0), 1) AS s0, coalesce(nullif(stddev_pop(floor), 0), 1) AS s1,
  coalesce(nullif(stddev_pop(floors_count), 0), 1) AS s2, coalesce(nullif(stddev_pop(total_meters), 0), 1) AS s3
  FROM complete)
SELECT url_id, (rooms_count - m0) / s0 AS z_rooms_count, (floor - m1) / s1 AS z_floor,
       (floors_count - m2) / s2 AS z_floors_count, (total_meters - m3) / s3 AS z_total_meters
FROM complete, st
"""

REGRESSION_METRICS_BY_ROOMS_SQL = f"""
WITH {COMPLETE_PROCESSED_SQL},
{_least_squares_sql("complete")},
pred AS (SELECT r.rooms_count, r.price, r.price - ({_PREDICTION}) AS e FROM complete r, coef c)
SELECT rooms_count, count(*) AS rows, avg(e * e) AS mse, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
  CASE WHEN count(*) < 2 THEN NULL
       WHEN var_pop(price) = 0 THEN CASE WHEN sum(e * e) = 0 THEN 1.0 ELSE 0.0 END
       ELSE 1 - sum(e * e) / (var_pop(price) * count(*)) END AS r2
FROM pred GROUP BY rooms_count
"""

TRAIN_AND_EVALUATE_SQL = f"""
WITH {COMPLETE_PROCESSED_SQL},
{SPLIT_SQL},
train AS (SELECT * FROM split WHERE split = 'train'),
{_least_squares_sql("train")}
SELECT r.url_id, r.split, r.price, {_PREDICTION} AS predicted_price FROM split r, coef c
"""


def _knn_sql(k: int = 5) -> str:
    from kvartal.plans.serving import PARSED_REQUESTS_SQL

    z = ", ".join(
        f"({f} - m{i}) / s{i} AS z{i}" for i, f in enumerate(S.FEATURES)
    )
    return f"""
WITH {PARSED_REQUESTS_SQL},
{COMPLETE_PROCESSED_SQL},
st AS (SELECT avg(rooms_count) AS m0, avg(floor) AS m1, avg(floors_count) AS m2, avg(total_meters) AS m3,
  coalesce(nullif(stddev_pop(rooms_count), 0), 1) AS s0, coalesce(nullif(stddev_pop(floor), 0), 1) AS s1,
  coalesce(nullif(stddev_pop(floors_count), 0), 1) AS s2, coalesce(nullif(stddev_pop(total_meters), 0), 1) AS s3
  FROM complete),
t AS (SELECT url_id, price, {z} FROM complete, st),
q AS (SELECT request_id, {z} FROM checked, st WHERE reason IS NULL),
d AS (
  SELECT q.request_id, t.url_id, t.price,
    (q.z0 - t.z0) ** 2 + (q.z1 - t.z1) ** 2 + (q.z2 - t.z2) ** 2 + (q.z3 - t.z3) ** 2 AS d2
  FROM q, t
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY round(d2, 9), url_id) AS rn FROM d
)
SELECT request_id, avg(price) AS knn_price FROM ranked WHERE rn <= {k} GROUP BY request_id
"""


KNN_PRICE_ESTIMATE_SQL = _knn_sql(5)

_TEST_METRICS = """count(*) AS test_rows, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
  CASE WHEN count(*) < 2 THEN NULL
       WHEN var_pop(price) = 0 THEN CASE WHEN sum(e * e) = 0 THEN 1.0 ELSE 0.0 END
       ELSE 1 - sum(e * e) / (var_pop(price) * count(*)) END AS r2"""

EVALUATE_SAVED_MODEL_SQL = f"""
WITH {COMPLETE_PROCESSED_SQL},
{SPLIT_SQL},
train AS (SELECT * FROM split WHERE split = 'train'),
{_least_squares_sql("train")},
pred AS (SELECT r.price, r.price - ({_PREDICTION}) AS e FROM split r, coef c WHERE r.split = 'test')
SELECT {_TEST_METRICS} FROM pred
"""

TRAIN_PRICE_MODEL_FROM_TABLE_SQL = f"""
WITH {COMPLETE_PROCESSED_SQL},
{SPLIT_SQL},
train AS (SELECT * FROM split WHERE split = 'train'),
{_least_squares_sql("train")},
pred AS (SELECT r.split, r.price, r.price - ({_PREDICTION}) AS e FROM split r, coef c)
SELECT split, count(*) AS rows,
  round(CASE WHEN count(*) < 2 THEN NULL
             WHEN var_pop(price) = 0 THEN CASE WHEN sum(e * e) = 0 THEN 1.0 ELSE 0.0 END
             ELSE 1 - sum(e * e) / (var_pop(price) * count(*)) END, 3) AS r2
FROM pred GROUP BY split
"""

PUBLISH_PRICE_MODEL_SQL = f"""
WITH {COMPLETE_PROCESSED_SQL},
{_least_squares_sql("complete")}
SELECT r.url_id,
  CASE WHEN r.rooms_count IS NOT NULL AND r.floor IS NOT NULL AND r.floors_count IS NOT NULL
            AND r.total_meters IS NOT NULL THEN {_PREDICTION} END AS predicted_price
FROM processed_listings r, coef c
"""


def _batch_lifecycle_sql() -> str:
    from kvartal.plans.training import TRAINING_ROWS_SQL

    return f"""
WITH training AS ({TRAINING_ROWS_SQL}),
complete AS (
  SELECT * FROM training WHERE rooms_count IS NOT NULL AND floor IS NOT NULL AND floors_count IS NOT NULL
    AND total_meters IS NOT NULL AND price IS NOT NULL
),
hashed AS (
  SELECT *, CAST(('0x' || substr(md5('42:' || segment || ':' || CAST(url_id AS VARCHAR)), 1, 8)) AS BIGINT) AS h
  FROM complete
),
split AS (
  SELECT * EXCLUDE (h),
    CASE WHEN row_number() OVER (ORDER BY h, segment, url_id) <= ceil(0.2 * count(*) OVER ()) THEN 'test'
         ELSE 'train' END AS split
  FROM hashed
),
train AS (SELECT * FROM split WHERE split = 'train'),
{_least_squares_sql("train")},
pred AS (SELECT r.price, r.price - ({_PREDICTION}) AS e FROM split r, coef c WHERE r.split = 'test')
SELECT (SELECT count(*) FROM train) AS train_rows, {_TEST_METRICS} FROM pred
"""


BATCH_LIFECYCLE_RUN_SQL = _batch_lifecycle_sql()


def _knn_bounds_sql(k: int = 5, slack: float = 1.1) -> str:
    """Per valid request: lowest and highest price among training rows an approximate answer may use."""
    exact = _knn_sql(k)
    head, _, _ = exact.rpartition("SELECT request_id, avg(price)")
    return f"""{head.rstrip()},
kth AS (SELECT request_id, max(d2) AS d5 FROM ranked WHERE rn <= {k} GROUP BY request_id)
SELECT d.request_id, min(d.price) AS low, max(d.price) AS high
FROM d JOIN kth USING (request_id)
WHERE d.d2 <= ({slack} * sqrt(kth.d5) + 1e-9) ** 2
GROUP BY d.request_id
"""


# For the approximate estimate: the mean of any 5 allowed neighbours lies in [low, high].
APPROX_KNN_BOUNDS_SQL = _knn_bounds_sql()
