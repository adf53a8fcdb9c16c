"""Integrity and quality checks of landed files and the keyed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvartal import schemas as S
from kvartal import session as sess
from kvartal.functions import listing as L
from kvartal.operators import merge as M
from kvartal.operators import quality as Q
from kvartal.sources import landing


def check_listing_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL or repeated keys of both tables and repeated non-NULL URLs of the raw table."""
    sess.configure(spark)
    store = landing.read_table(spark, tables_dir, "listing_store")
    processed = landing.read_table(spark, tables_dir, "processed_listings")
    return (
        M.key_violations(store, "listing_store", S.KEY)
        .unionByName(M.key_violations(processed, "processed_listings", S.KEY))
        .unionByName(M.key_violations(store, "listing_store", "url", allow_null=True))
    )


def find_orphan_processed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed rows whose key is missing from the raw table."""
    sess.configure(spark)
    store = landing.read_table(spark, tables_dir, "listing_store")
    processed = landing.read_table(spark, tables_dir, "processed_listings").select(S.KEY, *M.STATE_COLUMNS)
    return M.orphans(processed, store)


def stale_processed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed rows that a refresh would overwrite or that the raw values no longer support."""
    sess.configure(spark)
    store = landing.read_table(spark, tables_dir, "listing_store")
    processed = landing.read_table(spark, tables_dir, "processed_listings").select(S.KEY, *M.STATE_COLUMNS)
    return Q.stale_rows(processed, store)


def header_conformance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed file's header against the 18 required fields."""
    sess.configure(spark)
    return Q.header_conformance(landing.read_table(spark, tables_dir, "snapshot_files"))


def snapshot_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file, the dirty values the cleaning rules act on."""
    sess.configure(spark)
    files = landing.read_table(spark, tables_dir, "snapshot_files")
    rows = landing.read_table(spark, tables_dir, "listing_rows")
    return Q.snapshot_quality(files, rows)


def parse_snapshot_file_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment, scrape minute and both version labels of every landed file."""
    sess.configure(spark)
    files = landing.read_table(spark, tables_dir, "snapshot_files")
    ts = L.snapshot_ts("path")
    return files.select(
        "path",
        L.segment("path").alias("segment"),
        ts.alias("snapshot_ts"),
        L.version_label(ts, "minute").alias("label_minute"),
        L.version_label(ts, "second").alias("label_second"),
    )


def audit_raw_table_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: how many listings it has the newest row of, and how many of these the raw table lacks or holds outdated.

    Counts other than zero point to files that loads have skipped. Files are ordered
    by arrival time, then path. Only author, price and area can be outdated, since a load changes
    nothing else of a known listing.
    """
    sess.configure(spark)
    files = landing.read_table(spark, tables_dir, "snapshot_files").select("path", F.col("landed_at").cast("timestamp_ntz").alias("landed_at"))
    rows = landing.conform_landed(landing.read_table(spark, tables_dir, "listing_rows")).join(files, F.col("source_file") == F.col("path"))
    state = F.struct(*S.UPDATED_ON_CONFLICT)
    newest = rows.groupBy(L.listing_id("url").alias(S.KEY)).agg(F.max_by(F.struct("path", state.alias("new")), F.struct("landed_at", "path", "line_no")).alias("_n"))
    stored = M.conform_raw(landing.read_table(spark, tables_dir, "listing_store")).select(S.KEY, state.alias("old"))
    compared = newest.select(S.KEY, "_n.*").join(stored, S.KEY, "left")
    counts = compared.groupBy("path").agg(
        F.count("*").alias("newest"),
        F.count_if(F.col("old").isNull()).alias("missing"),
        F.count_if(F.col("old").isNotNull() & ~F.col("old").eqNullSafe(F.col("new"))).alias("outdated"),
    )
    return files.join(counts, "path", "left").fillna(0, ["newest", "missing", "outdated"])


# DuckDB statements of the same results, used by the tests as an oracle.
_REQUIRED_LIST = "[" + ", ".join(f"'{c}'" for c in S.LISTING_COLUMNS) + "]"

CHECK_LISTING_KEYS_SQL = """
SELECT 'listing_store' AS table_name, 'url_id' AS column_name, CAST(url_id AS VARCHAR) AS value,
       CASE WHEN url_id IS NULL THEN 'null_key' ELSE 'duplicate' END AS kind, count(*) AS rows
FROM listing_store GROUP BY url_id HAVING url_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'processed_listings', 'url_id', CAST(url_id AS VARCHAR),
       CASE WHEN url_id IS NULL THEN 'null_key' ELSE 'duplicate' END, count(*)
FROM processed_listings GROUP BY url_id HAVING url_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'listing_store', 'url', url, 'duplicate', count(*)
FROM listing_store WHERE url IS NOT NULL GROUP BY url HAVING count(*) > 1
"""

FIND_ORPHAN_PROCESSED_ROWS_SQL = """
SELECT p.url_id, p.rooms_count, p.floor, p.floors_count, p.total_meters, p.price
FROM processed_listings p
WHERE p.url_id IS NULL OR NOT EXISTS (SELECT 1 FROM listing_store s WHERE s.url_id = p.url_id)
"""

STALE_PROCESSED_ROWS_SQL = """
WITH r AS (
  SELECT url_id, rooms_count, floor, floors_count,
         CASE WHEN isnan(total_meters) THEN NULL ELSE total_meters END AS total_meters, price
  FROM listing_store
), j AS (
  SELECT p.url_id, p.price AS processed_price, r.price AS raw_price,
    coalesce(r.total_meters <= 90 AND r.price <= 55000000 AND r.rooms_count <> -1, false) AS passes,
    (p.rooms_count IS DISTINCT FROM r.rooms_count OR p.floor IS DISTINCT FROM r.floor
     OR p.floors_count IS DISTINCT FROM r.floors_count OR p.total_meters IS DISTINCT FROM r.total_meters
     OR p.price IS DISTINCT FROM r.price) AS differs
  FROM processed_listings p JOIN r ON p.url_id = r.url_id
)
SELECT url_id, CASE WHEN NOT passes THEN 'fails_filters' ELSE 'changed' END AS reason,
       processed_price, raw_price
FROM j WHERE NOT passes OR differs
"""

HEADER_CONFORMANCE_SQL = f"""
WITH h AS (
  SELECT path, string_split(header, ',') AS raw,
         list_transform(string_split(header, ','), lambda x: lower(replace(trim(x), ' ', '_'))) AS norm
  FROM snapshot_files
), r AS (SELECT {_REQUIRED_LIST} AS req)
SELECT path,
  list_filter(req, lambda f: NOT list_contains(norm, f)) AS missing,
  list_filter(norm, lambda x: NOT list_contains(req, x)) AS extra,
  len(list_filter(raw, lambda x: x <> lower(replace(trim(x), ' ', '_')))) > 0 AS respelled,
  list_filter(norm, lambda x: list_contains(req, x)) <> list_filter(req, lambda f: list_contains(norm, f)) AS reordered,
  len(list_filter(req, lambda f: NOT list_contains(norm, f))) = 0
    AND len(list_filter(norm, lambda x: NOT list_contains(req, x))) = 0 AS conforms
FROM h, r
"""

SNAPSHOT_QUALITY_REPORT_SQL = f"""
WITH per_file AS (
  SELECT source_file AS path, count(*) AS rows, count(*) - count(DISTINCT line_no) AS redelivered,
    count(*) FILTER (WHERE coalesce(TRY_CAST(regexp_extract(url, '/([0-9]+)/?$', 1) AS BIGINT), 0) = 0) AS no_id,
    count(*) FILTER (WHERE rooms_count = -1) AS rooms_sentinel,
    count(*) FILTER (WHERE rooms_count IS NULL) AS rooms_null,
    count(*) FILTER (WHERE total_meters IS NULL OR isnan(total_meters)) AS area_bad,
    count(*) FILTER (WHERE total_meters > 90 AND NOT isnan(total_meters)) AS area_over,
    count(*) FILTER (WHERE price IS NULL) AS price_null,
    count(*) FILTER (WHERE price > 55000000) AS price_over,
    count(*) FILTER (WHERE floor > floors_count) AS floor_above
  FROM listing_rows GROUP BY source_file
)
SELECT f.path, coalesce(rows, 0) AS rows, coalesce(redelivered, 0) AS redelivered, coalesce(no_id, 0) AS no_id,
  coalesce(rooms_sentinel, 0) AS rooms_sentinel, coalesce(rooms_null, 0) AS rooms_null,
  coalesce(area_bad, 0) AS area_bad, coalesce(area_over, 0) AS area_over, coalesce(price_null, 0) AS price_null,
  coalesce(price_over, 0) AS price_over, coalesce(floor_above, 0) AS floor_above,
  CAST(len(list_filter({_REQUIRED_LIST},
      lambda c: NOT list_contains(list_transform(string_split(f.header, ','),
                                            lambda x: lower(replace(trim(x), ' ', '_'))), c))) AS INTEGER)
    AS missing_fields
FROM snapshot_files f LEFT JOIN per_file p ON f.path = p.path
"""

PARSE_SNAPSHOT_FILE_NAMES_SQL = r"""
WITH t AS (
  SELECT path, regexp_extract(path, '([^/]*)$', 1) AS fname FROM snapshot_files
), p AS (
  SELECT path, split_part(fname, '_', 1) AS segment,
    try_strptime(regexp_extract(fname, '^[^_]*_([0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2})\.csv$', 1),
                 '%Y-%m-%d_%H-%M') AS snapshot_ts
  FROM t
)
SELECT path, segment, snapshot_ts, strftime(snapshot_ts, '%Y-%m-%d_%H-%M') AS label_minute,
       strftime(snapshot_ts, '%Y%m%d_%H%M%S') AS label_second
FROM p
"""

AUDIT_RAW_TABLE_LOADS_SQL = r"""
WITH owned AS (
  SELECT coalesce(TRY_CAST(regexp_extract(url, '/([0-9]+)/?$', 1) AS BIGINT), 0) AS url_id, f.path, r.author, r.price,
    CASE WHEN isnan(r.total_meters) THEN NULL ELSE r.total_meters END AS total_meters
  FROM listing_rows r JOIN snapshot_files f ON r.source_file = f.path
  QUALIFY row_number() OVER (PARTITION BY coalesce(TRY_CAST(regexp_extract(url, '/([0-9]+)/?$', 1) AS BIGINT), 0)
                           ORDER BY f.landed_at DESC, f.path DESC, r.line_no DESC) = 1
), compared AS (
  SELECT o.path, s.url_id IS NULL AS missing, s.url_id IS NOT NULL AND (o.author IS DISTINCT FROM s.author OR o.price IS DISTINCT FROM s.price
    OR o.total_meters IS DISTINCT FROM CASE WHEN isnan(s.total_meters) THEN NULL ELSE s.total_meters END) AS outdated
  FROM owned o LEFT JOIN listing_store s USING (url_id)
)
SELECT f.path, f.landed_at, count(c.path) AS newest, count(*) FILTER (c.missing) AS missing, count(*) FILTER (c.outdated) AS outdated
FROM snapshot_files f LEFT JOIN compared c USING (path) GROUP BY 1, 2
"""
