"""Streaming request jobs: scoring as requests arrive, and per-day outcome counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kvartal import session as sess
from kvartal.functions import requests as R
from kvartal.operators import models as MD
from kvartal.plans.serving import parsed_requests, publish_linear_model, score
from kvartal.sources import registry as RG
from kvartal.sources import tables as TB
from kvartal.streaming.common import configure_streaming, stream_table

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)
LATE_BY = "48 hours"


def score_request_stream(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Score every request available now with the newest registered model, chosen once at start.

    Answers are appended to a Parquet table through the file sink, whose
    log makes each micro-batch land exactly once across restarts.
    """
    configure_streaming(spark)
    out_dir = out_dir or sess.run_folder(spark, "score_request_stream")
    if TB.latest_path(spark, f"{out_dir}/registry") is None:
        publish_linear_model(spark, tables_dir, out_dir)
    chosen = RG.latest_version(TB.read_latest(spark, f"{out_dir}/registry")).first()
    model = MD.load_model(chosen["uri"])
    requests = stream_table(spark, tables_dir, "price_requests", REQUEST_SCHEMA, max_files)
    query = (
        score(model, requests)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start(f"{out_dir}/answers")
    )
    query.awaitTermination()
    return spark.read.parquet(f"{out_dir}/answers")


def outcome_updates(requests: DataFrame) -> DataFrame:
    """Streaming counts per (day, outcome, user); days close 48 hours after their end."""
    checked = (
        parsed_requests(requests)
        .withColumn("outcome", R.request_outcome("reason"))
        .withColumn("event_time", F.col("received_at").cast("timestamp"))
    )
    return (
        checked.withWatermark("event_time", LATE_BY)
        .groupBy(F.window("event_time", "1 day").alias("w"), "outcome", "user_name")
        .agg(F.count(F.lit(1)).alias("requests"))
        .select(F.to_date(F.col("w.start")).alias("day"), "outcome", "user_name", "requests")
    )


def current_counts(updates: DataFrame) -> DataFrame:
    """Per (day, outcome): requests and distinct users, from the newest update of each user's count."""
    newest = updates.groupBy("day", "outcome", "user_name").agg(F.max_by("requests", "batch").alias("requests"))
    return newest.groupBy("day", "outcome").agg(F.sum("requests").cast("bigint").alias("requests"), F.count(F.lit(1)).alias("users"))


def update_counts(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Write a micro-batch's counts per user, and a new version of the counts table below ``out_dir``/counts.

    Only the days of the batch are counted anew; all others are taken over from the version
    before. Writing the same batch again changes nothing.
    """
    spark, name = batch.sparkSession, TB.version_name(batch_id)
    if name in TB.committed_versions(spark, f"{out_dir}/counts"):
        return
    TB.write_once(batch, f"{out_dir}/updates/batch={batch_id}")
    updates = spark.read.option("basePath", f"{out_dir}/updates").parquet(f"{out_dir}/updates")
    days = [r[0] for r in updates.where(F.col("batch") == batch_id).select("day").distinct().collect()]
    counts = current_counts(updates.where(F.col("day").isin(days)))
    before = TB.latest_path(spark, f"{out_dir}/counts")
    if before is not None:
        counts = counts.unionByName(spark.read.parquet(before).where(~F.col("day").isin(days)))
    # Few rows are left, so one file holds them. Merging partitions without a shuffle would have one task count all of them.
    TB.commit(counts.repartition(1), f"{out_dir}/counts", name)


def stream_request_outcome_counts(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Keep per-day outcome counts current from the request stream; returns the counts table.

    The aggregation state is checkpointed, and each micro-batch writes a new version of
    the counts table, a few rows a day, which can be read from ``out_dir``/counts at any time. A restart
    neither loses nor double-counts requests.
    """
    configure_streaming(spark)
    out_dir = out_dir or sess.run_folder(spark, "stream_request_outcome_counts")
    requests = stream_table(spark, tables_dir, "price_requests", REQUEST_SCHEMA, max_files)
    query = (
        outcome_updates(requests)
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .foreachBatch(lambda batch, batch_id: update_counts(batch, batch_id, out_dir))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return TB.read_latest(spark, f"{out_dir}/counts")
