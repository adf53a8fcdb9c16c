"""Data-quality reports over landed files, listing rows and the keyed tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kvartal import schemas as S
from kvartal.functions import listing as L
from kvartal.operators.merge import STATE_COLUMNS, conform_raw


def _required() -> Column:
    return F.array(*[F.lit(c) for c in S.LISTING_COLUMNS])


def normalized_header(header: Column | str) -> Column:
    """Header names split on ',' and normalised: trimmed, spaces to '_', lower case."""
    raw = F.split(F.col(header) if isinstance(header, str) else header, ",", -1)
    return F.transform(raw, lambda x: F.lower(F.regexp_replace(F.trim(x), " ", "_")))


def missing_fields(header: Column | str) -> Column:
    """Required fields absent from the header after normalising, in the required order."""
    norm = normalized_header(header)
    return F.filter(_required(), lambda f: ~F.array_contains(norm, f))


def header_conformance(files: DataFrame, path: str = "path", header: str = "header") -> DataFrame:
    """Per file: missing and extra fields, whether names were respelled or reordered, conformity."""
    raw = F.split(F.col(header), ",", -1)
    norm = normalized_header(header)
    required = _required()
    present_in_header_order = F.filter(norm, lambda x: F.array_contains(required, x))
    present_in_required_order = F.filter(required, lambda f: F.array_contains(norm, f))
    missing = missing_fields(header)
    extra = F.filter(norm, lambda x: ~F.array_contains(required, x))
    respelled = F.exists(raw, lambda x: x != F.lower(F.regexp_replace(F.trim(x), " ", "_")))
    return files.select(
        F.col(path).alias("path"),
        missing.alias("missing"),
        extra.alias("extra"),
        respelled.alias("respelled"),
        (present_in_header_order != present_in_required_order).alias("reordered"),
        ((F.size(missing) == 0) & (F.size(extra) == 0)).alias("conforms"),
    )


def snapshot_quality(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Per landed file, counts of the dirty values the cleaning rules act on (zeros for empty files)."""
    one = F.lit(1)
    area = F.col("total_meters")
    per_file = rows.groupBy(F.col("source_file").alias("path")).agg(
        F.count(one).alias("rows"),
        (F.count(one) - F.countDistinct("line_no")).alias("redelivered"),
        F.count(F.when(L.listing_id("url") == 0, one)).alias("no_id"),
        F.count(F.when(F.col("rooms_count") == S.ROOMS_SENTINEL, one)).alias("rooms_sentinel"),
        F.count(F.when(F.col("rooms_count").isNull(), one)).alias("rooms_null"),
        F.count(F.when(area.isNull() | F.isnan(area), one)).alias("area_bad"),
        F.count(F.when(L.nan_to_null(area) > S.MAX_AREA, one)).alias("area_over"),
        F.count(F.when(F.col("price").isNull(), one)).alias("price_null"),
        F.count(F.when(F.col("price") > S.MAX_PRICE, one)).alias("price_over"),
        F.count(F.when(F.col("floor") > F.col("floors_count"), one)).alias("floor_above"),
    )
    counts = [c for c in per_file.columns if c != "path"]
    return files.select("path", F.size(missing_fields("header")).alias("missing_fields")).join(
        per_file, "path", "left"
    ).select("path", *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in counts], "missing_fields")


def price_changes(keyed_rows: DataFrame) -> DataFrame:
    """Per listing: priced scrape minutes, first and last price, and how often it changed.

    The price of a minute is the largest non-NULL price seen then. The
    window runs over one row per (listing, minute), never over raw rows.
    """
    per_minute = (
        keyed_rows.where((F.col(S.KEY) != 0) & F.col("snapshot_ts").isNotNull() & F.col("price").isNotNull())
        .groupBy(S.KEY, "snapshot_ts")
        .agg(F.max("price").alias("price"))
    )
    w = Window.partitionBy(S.KEY).orderBy("snapshot_ts")
    flagged = per_minute.withColumn(
        "_changed", F.coalesce((F.col("price") != F.lag("price").over(w)).cast("int"), F.lit(0))
    )
    return flagged.groupBy(S.KEY).agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.min_by("price", "snapshot_ts").alias("first_price"),
        F.max_by("price", "snapshot_ts").alias("last_price"),
        F.sum("_changed").cast("bigint").alias("changes"),
    )


def cross_segment_duplicates(keyed_rows: DataFrame) -> DataFrame:
    """Listings (key 0 aside) seen under two or more segments: the segments and all their rows."""
    return (
        keyed_rows.where(F.col(S.KEY) != 0)
        .groupBy(S.KEY)
        .agg(F.array_sort(F.collect_set("segment")).alias("segments"), F.count(F.lit(1)).alias("rows"))
        .where(F.size("segments") >= 2)
    )


def stale_rows(processed: DataFrame, raw: DataFrame) -> DataFrame:
    """Processed rows whose raw row changed ('changed') or now fails the filters ('fails_filters')."""
    r = conform_raw(raw).select(S.KEY, *[F.col(c).alias(f"raw_{c}") for c in STATE_COLUMNS])
    joined = processed.join(r, S.KEY)
    passes = L.passes_training_filters("raw_total_meters", "raw_price", "raw_rooms_count")
    differs = F.lit(False)
    for c in STATE_COLUMNS:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"raw_{c}"))
    reason = F.when(~passes, F.lit("fails_filters")).when(differs, F.lit("changed"))
    return joined.select(
        S.KEY, reason.alias("reason"), F.col("price").alias("processed_price"), F.col("raw_price").alias("raw_price")
    ).where(F.col("reason").isNotNull())
