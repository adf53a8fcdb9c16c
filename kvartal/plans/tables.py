"""Jobs that keep the keyed raw and processed listing tables up to date.

Jobs that load the files of given days store only what these files change and
merge it on reading (see ``kvartal.sources.loads``). Jobs that merge all landed rows at
once write whole tables as new versions (see ``kvartal.sources.tables``). A
folder being read is never overwritten.
"""

from __future__ import annotations

import datetime as _dt
import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kvartal import schemas as S
from kvartal import session as sess
from kvartal.functions import listing as L
from kvartal.operators import merge as M
from kvartal.sources import landing
from kvartal.sources import loads as LD
from kvartal.sources import tables as TB

log = logging.getLogger(__name__)


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All landed rows, conformed, keyed, with their storage position ``_stored``."""
    rows = landing.read_landed_rows(spark, f"{tables_dir.rstrip('/')}/listing_rows.parquet")
    conformed = landing.conform_landed(rows, keep=("source_file", "line_no", "_stored"))
    return conformed.withColumn(S.KEY, L.listing_id("url"))


def _default_load_ts(keyed: DataFrame) -> _dt.datetime:
    """Load time of a batch when none is given: its newest scrape minute, else now."""
    newest = keyed.agg(F.max(L.snapshot_ts("source_file"))).first()[0]
    return newest or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.conform_raw(landing.read_table(spark, tables_dir, "listing_store"))


def _processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.read_table(spark, tables_dir, "processed_listings").select(S.KEY, *M.STATE_COLUMNS)


def upsert_raw_listings(
    spark: SparkSession, tables_dir: str, load_ts: _dt.datetime | None = None, out_dir: str | None = None
) -> DataFrame:
    """Merge every landed row, in storage order, into the raw table and return the new table."""
    sess.configure(spark)
    out_dir = out_dir or sess.run_folder(spark, "upsert_raw_listings")
    keyed = _landed(spark, tables_dir)
    load_ts = load_ts or _default_load_ts(keyed)
    batch = M.prepare_batch(keyed, F.lit("0"), F.col("_stored"), F.lit(load_ts))
    root = f"{out_dir}/raw"
    path = TB.commit(M.upsert_raw(TB.latest_or(spark, root, _store(spark, tables_dir)), batch), root, TB.next_version(spark, root))
    return spark.read.parquet(path)


def refresh_listing_tables(
    spark: SparkSession, tables_dir: str, load_ts: _dt.datetime | None = None, out_dir: str | None = None
) -> DataFrame:
    """Load all landed rows into the raw table, then refresh the processed table from it.

    Writes both tables; returns the processed one. Replaying the same batch
    on the result changes nothing.
    """
    sess.configure(spark)
    out_dir = out_dir or sess.run_folder(spark, "refresh_listing_tables")
    keyed = _landed(spark, tables_dir)
    load_ts = load_ts or _default_load_ts(keyed)
    batch = M.prepare_batch(keyed, F.lit("0"), F.col("_stored"), F.lit(load_ts))
    raw_root, proc_root = f"{out_dir}/raw", f"{out_dir}/processed"
    raw_version, proc_version = TB.next_version(spark, raw_root), TB.next_version(spark, proc_root)
    _, processed = M.commit_steps(
        TB.latest_or(spark, raw_root, _store(spark, tables_dir)),
        TB.latest_or(spark, proc_root, _processed(spark, tables_dir)),
        batch,
        "0",
        f"{out_dir}/stage/{raw_version}",
        f"{raw_root}/{raw_version}",
        f"{proc_root}/{proc_version}",
    )
    return processed


def refresh_processed_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert every raw row passing the filters into the processed table, in one commit."""
    sess.configure(spark)
    out_dir = out_dir or sess.run_folder(spark, "refresh_processed_table")
    root = f"{out_dir}/processed"
    refreshed = M.refresh_processed(_store(spark, tables_dir), TB.latest_or(spark, root, _processed(spark, tables_dir)))
    path = TB.commit(refreshed, root, TB.next_version(spark, root))
    return spark.read.parquet(path)


def landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files with their segment and landing date."""
    files = landing.read_table(spark, tables_dir, "snapshot_files")
    return files.select(
        "path",
        F.col("landed_at").cast("timestamp_ntz").alias("landed_at"),
        L.segment("path").alias("segment"),
        F.to_date("landed_at").alias("landed_day"),
    )


def latest_landing_day(spark: SparkSession, tables_dir: str) -> _dt.date:
    """The newest date on which files landed."""
    day = landed_files(spark, tables_dir).agg(F.max("landed_day")).first()[0]
    if day is None:
        raise LookupError("no landed files")
    return day


def load_days(
    spark: SparkSession,
    tables_dir: str,
    tables: LD.Tables,
    days: DataFrame,
    load_date: Column,
    part: Column | None = None,
    then: Callable[[LD.Tables], LD.Tables] | None = None,
) -> LD.Tables:
    """Apply all files of segments 1 to 3 that landed on the given days and aren't in the tables yet.

    Files go by landing day, segment, arrival time and path, whenever they are applied. Each day is a load step.
    ``part`` says which files are committed together, and ``then`` is applied to the tables after each part.
    """
    files = landed_files(spark, tables_dir).join(days, "landed_day").where(F.col("segment").isin(S.DAILY_SEGMENTS))
    rows = landing.conform_landed(landing.read_table(spark, tables_dir, "listing_rows"), keep=("source_file", "line_no"))
    rows = rows.withColumn(S.KEY, L.listing_id("url")).join(files.withColumnRenamed("path", "source_file"), "source_file")
    day = F.date_format("landed_day", "yyyy-MM-dd")
    order = M.step_key(day, F.col("segment"), M.sortable_time(F.col("landed_at")), F.col("source_file"))
    return LD.load_files(tables, rows, order, day, load_date, part, then)


def _daily_tables(spark: SparkSession, tables_dir: str, out_dir: str, processed: bool) -> LD.Tables:
    LD.create(spark, out_dir, _store(spark, tables_dir), _processed(spark, tables_dir) if processed else None)
    return LD.open_tables(spark, out_dir)


def load_daily_listing_batch(
    spark: SparkSession,
    tables_dir: str,
    run_date: _dt.date | None = None,
    load_ts: _dt.datetime | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert one landing day's rows of segments 1 to 3 into the raw table; returns the raw table.

    ``run_date`` defaults to the newest landing day and ``load_ts`` to that
    day at 00:00. The day's rows are read once and each segment is committed on its
    own. A later run with the same ``out_dir`` adds the files that have landed since.
    """
    sess.configure(spark)
    out_dir = out_dir or sess.run_folder(spark, "load_daily_listing_batch")
    run_date = run_date or latest_landing_day(spark, tables_dir)
    load_ts = load_ts or _dt.datetime.combine(run_date, _dt.time())
    days = spark.createDataFrame([(run_date,)], "landed_day date")
    tables = load_days(spark, tables_dir, _daily_tables(spark, tables_dir, out_dir, False), days, F.lit(load_ts), part=F.col("segment"))
    return LD.read_raw(LD.compact(tables))


def daily_refresh_and_retrain(
    spark: SparkSession,
    tables_dir: str,
    run_date: _dt.date | None = None,
    load_ts: _dt.datetime | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """The daily job: load a day into the raw table, refresh the processed table, retrain.

    Creates both tables (bulk-loaded from the given ones) when absent,
    commits the raw table per segment and the processed table once, then
    retrains the linear model on the processed table and saves it as
    ``model_yyyyMMdd_HHmmss``. Returns the processed table.
    """
    from kvartal.plans import modelling

    sess.configure(spark)
    out_dir = out_dir or sess.run_folder(spark, "daily_refresh_and_retrain")
    run_date = run_date or latest_landing_day(spark, tables_dir)
    load_ts = load_ts or _dt.datetime.combine(run_date, _dt.time())
    days = spark.createDataFrame([(run_date,)], "landed_day date")
    tables = load_days(spark, tables_dir, _daily_tables(spark, tables_dir, out_dir, True), days, F.lit(load_ts), part=F.col("segment"))
    processed = LD.read_processed(LD.compact(LD.refresh(tables)))
    modelling.train_from_table(spark, processed, f"{out_dir}/models", style="second")
    return processed


def replay_daily_batches(
    spark: SparkSession, tables_dir: str, days_per_unit: int = 31, out_dir: str | None = None
) -> DataFrame:
    """Backfill every landing day in order as a daily load of segments 1 to 3; returns the processed table.

    All files are read once, and their changes are stored by units of ``days_per_unit`` days. Then
    unit after unit is committed to both tables, which hold each day's changes under that day, as a load of
    the day alone would. ``loads.read_raw`` and ``loads.read_processed`` give the tables as they were after any
    day. A rerun with the same ``out_dir`` goes on after the last finished unit and adds files that have come
    since for any day.
    """
    sess.configure(spark)
    out_dir = out_dir or sess.run_folder(spark, "replay_daily_batches")
    tables = _daily_tables(spark, tables_dir, out_dir, True)
    files = landed_files(spark, tables_dir).where(F.col("segment").isin(S.DAILY_SEGMENTS))
    days = [r[0] for r in files.select("landed_day").distinct().orderBy("landed_day").collect()]
    if days:
        units = [(day, days[at - at % days_per_unit].isoformat()) for at, day in enumerate(days)]
        dated = spark.createDataFrame(units, "landed_day date, unit string")
        tables = load_days(spark, tables_dir, tables, dated, F.col("landed_day").cast("timestamp_ntz"), F.col("unit"), _refresh_unit)
    # Nothing is left to refresh, unless an earlier run stopped just before.
    return LD.read_processed(LD.compact(LD.refresh(tables)))


def _refresh_unit(tables: LD.Tables) -> LD.Tables:
    log.info("replayed the days of the unit from %s", tables.commits[-1].label)
    return LD.refresh(tables)


def create_listing_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Create the raw and processed tables if absent, bulk-loading the given ones; return the raw table."""
    sess.configure(spark)
    out_dir = out_dir or sess.run_folder(spark, "create_listing_tables")
    raw_root, proc_root = f"{out_dir}/raw", f"{out_dir}/processed"
    TB.create_if_absent(spark, raw_root, S.RAW_TABLE_SCHEMA, _store(spark, tables_dir))
    TB.create_if_absent(spark, proc_root, S.PROCESSED_TABLE_SCHEMA, _processed(spark, tables_dir))
    return TB.read_latest(spark, raw_root)


# DuckDB statements of the same results, used by the tests as an oracle.
REFRESH_PROCESSED_TABLE_SQL = """
WITH cand AS (
  SELECT url_id, arg_max(rooms_count, load_date) AS rooms_count, arg_max(floor, load_date) AS floor,
         arg_max(floors_count, load_date) AS floors_count, arg_max(total_meters, load_date) AS total_meters,
         arg_max(price, load_date) AS price
  FROM listing_store
  WHERE total_meters <= 90 AND NOT isnan(total_meters) AND price <= 55000000 AND rooms_count <> -1
  GROUP BY url_id
)
SELECT url_id, rooms_count, floor, floors_count, total_meters, price FROM processed_listings
WHERE url_id NOT IN (SELECT url_id FROM cand)
UNION ALL SELECT * FROM cand
"""

CREATE_LISTING_TABLES_SQL = """
SELECT url_id, load_date, author, author_type, url, location, deal_type, accommodation_type, floor,
       floors_count, rooms_count,
       CASE WHEN isnan(total_meters) THEN NULL ELSE total_meters END AS total_meters,
       CASE WHEN isnan(price_per_month) THEN NULL ELSE price_per_month END AS price_per_month,
       CASE WHEN isnan(commissions) THEN NULL ELSE commissions END AS commissions,
       price, district, street, house_number, underground, residential_complex
FROM listing_store
"""
