"""Jobs over landed listing rows: keys, dedup, per-segment cap and the training set.

The training-set build keys every landed row (segment from the file name,
listing id from the URL), keeps the newest row of the 1,500 largest ids per
segment, and only then applies the area, price and room filters, as the
file-based lifecycle does. Both steps are windows with a partial top-k before
the shuffle, so neither a hot listing nor a large segment lands whole in one
task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvartal import schemas as S
from kvartal import session as sess
from kvartal.functions import listing as L
from kvartal.operators import cleaning as C
from kvartal.operators import quality as Q
from kvartal.operators.ranking import latest_per_key, top_n_per_group, value_counts
from kvartal.sources import landing
from kvartal.sources import tables as TB


def keyed_rows(listing_rows: DataFrame) -> DataFrame:
    """Landed rows with segment, scrape minute and listing id; NaN as NULL."""
    conformed = landing.conform_landed(listing_rows)
    return C.with_listing_keys(conformed)


def load_keyed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed_rows(landing.read_table(spark, tables_dir, "listing_rows"))


def dedup_per_segment(keyed: DataFrame) -> DataFrame:
    """One row per (segment, url_id): newest scrape minute, then larger path, then larger line."""
    return latest_per_key(keyed, ["segment", S.KEY], L.newest_first("source_file", "line_no"))


def newest_of_largest_ids(keyed: DataFrame, n: int = S.SEGMENT_CAP) -> DataFrame:
    """The newest row of each of the ``n`` largest url_ids of every segment.

    The ids are chosen first, from two narrow columns, and sent to all tasks (at most
    ``n`` a segment), so only their rows are shuffled with all columns.
    """
    ids = keyed.select("segment", S.KEY).distinct()
    chosen = top_n_per_group(ids, ["segment"], [F.desc(S.KEY)], n, rank_col="_rank").drop("_rank")
    return dedup_per_segment(keyed.join(F.broadcast(chosen), ["segment", S.KEY], "left_semi"))


def training_rows(keyed: DataFrame, n: int = S.SEGMENT_CAP, segments: list[str] | None = S.TRAINING_SEGMENTS) -> DataFrame:
    """Cap, dedup, then filter and project: the training rows keyed by (segment, url_id)."""
    if segments is not None:
        keyed = keyed.where(F.col("segment").isin(segments))
    capped = newest_of_largest_ids(keyed, n)
    return C.filter_training_rows(capped).select("segment", S.KEY, *S.TRAINING_COLUMNS)


def build_training_set(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, cap: int = S.SEGMENT_CAP
) -> DataFrame:
    """Build the price model's training table from all landed rows.

    Writes each segment's deduplicated, capped extract, reads back segments
    1 to 4, filters, and returns the training table. In a folder used before, the
    new table is the next version; readers of the last one aren't disturbed.
    """
    sess.configure(spark)
    out_dir = out_dir or sess.run_folder(spark, "build_training_set")
    capped = newest_of_largest_ids(load_keyed_rows(spark, tables_dir), cap)
    version = TB.next_version(spark, f"{out_dir}/training")
    extracts = f"{out_dir}/extracts/{version}-{uuid.uuid4().hex[:8]}"
    landing.write_segment_extracts(capped, extracts)
    kept = C.filter_training_rows(
        landing.read_segment_extracts(spark, extracts, S.TRAINING_SEGMENTS, capped.schema)
    )
    table = TB.commit(kept.select("segment", S.KEY, *S.TRAINING_COLUMNS), f"{out_dir}/training", version)
    return landing.read_training_table(spark, table)


def dedup_listings_per_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The surviving landed row (source_file, line_no) of every (segment, url_id)."""
    sess.configure(spark)
    keyed = load_keyed_rows(spark, tables_dir).select("segment", S.KEY, "source_file", "line_no")
    return dedup_per_segment(keyed)


def top_listings_per_segment(spark: SparkSession, tables_dir: str, n: int = S.SEGMENT_CAP) -> DataFrame:
    """Distinct url_id per segment ranked largest first, ranks 1..n."""
    sess.configure(spark)
    keys = load_keyed_rows(spark, tables_dir).select("segment", S.KEY).distinct()
    return top_n_per_group(keys, ["segment"], [F.desc(S.KEY)], n, rank_col="rank").select(
        "segment", S.KEY, F.col("rank").cast("int").alias("rank")
    )


def latest_listing_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest observed state of every listing across all snapshots (no filter)."""
    sess.configure(spark)
    keyed = load_keyed_rows(spark, tables_dir).select(
        S.KEY, "source_file", "line_no", "rooms_count", "floor", "floors_count", "total_meters", "price"
    )
    return latest_per_key(keyed, [S.KEY], L.newest_first("source_file", "line_no"))


def training_set_funnel(spark: SparkSession, tables_dir: str, cap: int = S.SEGMENT_CAP) -> DataFrame:
    """Per segment: input rows, distinct listings, capped listings, kept rows and their price total."""
    sess.configure(spark)
    keyed = load_keyed_rows(spark, tables_dir)
    counts = keyed.groupBy("segment").agg(
        F.count(F.lit(1)).alias("input_rows"), F.countDistinct(S.KEY).alias("deduped")
    )
    kept = (
        training_rows(keyed, cap, segments=None)
        .groupBy("segment")
        .agg(F.count(F.lit(1)).alias("kept"), F.sum("price").alias("price_sum"))
    )
    return counts.join(kept, "segment", "left").select(
        "segment",
        "input_rows",
        "deduped",
        F.least(F.col("deduped"), F.lit(cap).cast("bigint")).alias("capped"),
        F.coalesce("kept", F.lit(0).cast("bigint")).alias("kept"),
        F.coalesce("price_sum", F.lit(0).cast("bigint")).alias("price_sum"),
    )


def room_count_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per room count (sentinel included, NULL excluded), most frequent first."""
    sess.configure(spark)
    rows = landing.read_table(spark, tables_dir, "listing_rows").select("rooms_count")
    return value_counts(rows, "rooms_count").select(
        "rooms_count", "rows", F.col("rank").cast("int").alias("rank")
    )


def extract_listing_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct URL (NULL counted once) with its listing id."""
    sess.configure(spark)
    urls = landing.read_table(spark, tables_dir, "listing_rows").select("url").distinct()
    return urls.withColumn(S.KEY, L.listing_id("url"))


def cross_segment_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings found under more than one searched room count."""
    sess.configure(spark)
    keyed = load_keyed_rows(spark, tables_dir).select("segment", S.KEY)
    return Q.cross_segment_duplicates(keyed)


def listing_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listing's priced scrape minutes, first and last price and number of changes."""
    sess.configure(spark)
    keyed = load_keyed_rows(spark, tables_dir).select(S.KEY, "snapshot_ts", "price")
    return Q.price_changes(keyed)


def exploration_rows(listing_rows: DataFrame) -> DataFrame:
    """All rows, repeats included, without the room sentinel (NULL rooms kept): features and price."""
    conformed = landing.conform_landed(listing_rows, keep=())
    return C.project_training_columns(C.filter_known_rooms(conformed, keep_null=True))


def build_exploration_set(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the exploration table (no dedup, cap, area or price filter)."""
    sess.configure(spark)
    out_dir = out_dir or sess.run_folder(spark, "build_exploration_set")
    rows = exploration_rows(landing.read_table(spark, tables_dir, "listing_rows"))
    path = f"{out_dir}/exploration"
    rows.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# DuckDB statements of the same results, used by the tests as an oracle.
# ``KEYED_ROWS_SQL`` is the shared CTE that keys landed rows.
KEYED_ROWS_SQL = r"""
keyed AS (
  SELECT *,
    split_part(regexp_extract(source_file, '([^/]*)$', 1), '_', 1) AS segment,
    try_strptime(regexp_extract(regexp_extract(source_file, '([^/]*)$', 1),
        '^[^_]*_([0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2})\.csv$', 1), '%Y-%m-%d_%H-%M') AS snapshot_ts,
    coalesce(TRY_CAST(regexp_extract(url, '/([0-9]+)/?$', 1) AS BIGINT), 0) AS url_id,
    CASE WHEN isnan(total_meters) THEN NULL ELSE total_meters END AS area
  FROM listing_rows
)"""

DEDUP_PER_SEGMENT_SQL = f"""
WITH {KEYED_ROWS_SQL},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY segment, url_id
    ORDER BY coalesce(snapshot_ts, TIMESTAMP '0001-01-01') DESC, source_file DESC, line_no DESC) AS rn
  FROM keyed
)"""

DEDUP_LISTINGS_PER_SEGMENT_SQL = f"""{DEDUP_PER_SEGMENT_SQL}
SELECT segment, url_id, source_file, line_no FROM ranked WHERE rn = 1
"""

TRAINING_ROWS_SQL = f"""{DEDUP_PER_SEGMENT_SQL},
capped AS (
  SELECT *, row_number() OVER (PARTITION BY segment ORDER BY url_id DESC) AS pos
  FROM ranked WHERE rn = 1
)
SELECT segment, url_id, rooms_count, floor, floors_count, area AS total_meters, price
FROM capped
WHERE pos <= 1500 AND area <= 90 AND price <= 55000000 AND rooms_count <> -1
  AND segment IN ('1', '2', '3', '4')
"""

TOP_LISTINGS_PER_SEGMENT_SQL = f"""
WITH {KEYED_ROWS_SQL},
keys AS (SELECT DISTINCT segment, url_id FROM keyed),
ranked AS (SELECT segment, url_id,
  CAST(row_number() OVER (PARTITION BY segment ORDER BY url_id DESC) AS INTEGER) AS rank FROM keys)
SELECT * FROM ranked WHERE rank <= 1500
"""

LATEST_LISTING_PER_KEY_SQL = f"""
WITH {KEYED_ROWS_SQL},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY url_id
    ORDER BY coalesce(snapshot_ts, TIMESTAMP '0001-01-01') DESC, source_file DESC, line_no DESC) AS rn
  FROM keyed
)
SELECT url_id, source_file, line_no, rooms_count, floor, floors_count, area AS total_meters, price
FROM ranked WHERE rn = 1
"""

TRAINING_SET_FUNNEL_SQL = f"""{DEDUP_PER_SEGMENT_SQL},
capped AS (
  SELECT *, row_number() OVER (PARTITION BY segment ORDER BY url_id DESC) AS pos
  FROM ranked WHERE rn = 1
),
kept AS (
  SELECT segment, count(*) AS kept, sum(price) AS price_sum FROM capped
  WHERE pos <= 1500 AND area <= 90 AND price <= 55000000 AND rooms_count <> -1
  GROUP BY segment
),
counts AS (
  SELECT segment, count(*) AS input_rows, count(DISTINCT url_id) AS deduped FROM keyed GROUP BY segment
)
SELECT c.segment, c.input_rows, c.deduped, least(c.deduped, 1500) AS capped,
       coalesce(k.kept, 0) AS kept, CAST(coalesce(k.price_sum, 0) AS BIGINT) AS price_sum
FROM counts c LEFT JOIN kept k USING (segment)
"""

ROOM_COUNT_DISTRIBUTION_SQL = """
SELECT rooms_count, rows,
  CAST(row_number() OVER (ORDER BY rows DESC, rooms_count) AS INTEGER) AS rank
FROM (SELECT rooms_count, count(*) AS rows FROM listing_rows
      WHERE rooms_count IS NOT NULL GROUP BY rooms_count)
"""

EXTRACT_LISTING_IDS_SQL = """
SELECT url, coalesce(TRY_CAST(regexp_extract(url, '/([0-9]+)/?$', 1) AS BIGINT), 0) AS url_id
FROM (SELECT DISTINCT url FROM listing_rows)
"""

CROSS_SEGMENT_DUPLICATES_SQL = f"""
WITH {KEYED_ROWS_SQL}
SELECT url_id, list_sort(list_distinct(list(segment))) AS segments, count(*) AS rows
FROM keyed WHERE url_id <> 0
GROUP BY url_id HAVING count(DISTINCT segment) >= 2
"""

LISTING_PRICE_CHANGES_SQL = f"""
WITH {KEYED_ROWS_SQL},
per_minute AS (
  SELECT url_id, snapshot_ts, max(price) AS price FROM keyed
  WHERE url_id <> 0 AND snapshot_ts IS NOT NULL AND price IS NOT NULL
  GROUP BY url_id, snapshot_ts
),
flagged AS (
  SELECT *, CASE WHEN price <> lag(price) OVER (PARTITION BY url_id ORDER BY snapshot_ts)
                 THEN 1 ELSE 0 END AS changed
  FROM per_minute
)
SELECT url_id, count(*) AS snapshots, arg_min(price, snapshot_ts) AS first_price,
       arg_max(price, snapshot_ts) AS last_price, CAST(sum(changed) AS BIGINT) AS changes
FROM flagged GROUP BY url_id
"""

BUILD_EXPLORATION_SET_SQL = """
SELECT rooms_count, floor, floors_count,
       CASE WHEN isnan(total_meters) THEN NULL ELSE total_meters END AS total_meters, price
FROM listing_rows WHERE rooms_count IS DISTINCT FROM -1
"""
