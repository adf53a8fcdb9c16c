"""Column expressions over listing URLs and snapshot file names.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kvartal import schemas as S

# The listing id is the run of ASCII digits ending the URL path, after a '/'
# and before at most one final '/'. ``\z`` anchors at the very end, so a
# trailing newline does not count as the end.
LISTING_ID_PATTERN = r"/([0-9]+)/?\z"
# A snapshot file is named <segment>_<yyyy-MM-dd_HH-mm>.csv.
SNAPSHOT_MINUTE_PATTERN = r"^[^_]*_([0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2})\.csv\z"
MINUTE_FORMAT = "yyyy-MM-dd_HH-mm"
SECOND_FORMAT = "yyyyMMdd_HHmmss"
# Snapshots whose name carries no valid minute rank before every real one.
OLDEST = "0001-01-01 00:00:00"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def listing_id(url: Column | str) -> Column:
    """Numeric listing key of a URL; 0 when there is none.

    Leading zeros are dropped; a NULL URL, a URL ending in a query, slug,
    fragment or double slash, and a number too large for a long all give 0.
    """
    digits = F.regexp_extract(_col(url), LISTING_ID_PATTERN, 1)
    return F.coalesce(digits.try_cast("bigint"), F.lit(0).cast("bigint"))


def file_name(path: Column | str) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(_col(path), "/", -1)


def segment(path: Column | str) -> Column:
    """Searched room count: the file name up to its first '_' (whole name if none)."""
    return F.substring_index(file_name(path), "_", 1)


def snapshot_ts(path: Column | str) -> Column:
    """Scrape minute written in the file name, as TIMESTAMP_NTZ; NULL when absent or invalid."""
    text = F.regexp_extract(file_name(path), SNAPSHOT_MINUTE_PATTERN, 1)
    return parse_time(text, MINUTE_FORMAT)


def parse_time(text: Column, fmt: str) -> Column:
    """Strictly parse naive local time text; NULL for empty or impossible dates."""
    parsed = F.try_to_timestamp(F.nullif(text, F.lit("")), F.lit(fmt))
    return parsed.cast("timestamp_ntz")


def snapshot_order(path: Column | str, line_no: Column | str = "line_no") -> Column:
    """Recency of a landed row: scrape minute (missing ranks oldest), then path, then line."""
    return F.struct(
        F.coalesce(snapshot_ts(path), F.lit(OLDEST).cast("timestamp_ntz")).alias("ts"),
        _col(path).alias("path"),
        _col(line_no).alias("line_no"),
    )


def newest_first(path: Column | str = "source_file", line_no: Column | str = "line_no") -> list[Column]:
    """Sort expressions putting the most recent landed row first (see ``snapshot_order``)."""
    ts = F.coalesce(snapshot_ts(path), F.lit(OLDEST).cast("timestamp_ntz"))
    return [ts.desc(), _col(path).desc(), _col(line_no).desc()]


def version_label(ts: Column | str, style: str = "minute") -> Column:
    """Label a time as ``yyyy-MM-dd_HH-mm`` (style ``minute``) or ``yyyyMMdd_HHmmss`` (``second``)."""
    fmt = {"minute": MINUTE_FORMAT, "second": SECOND_FORMAT}[style]
    return F.date_format(_col(ts), fmt)


def nan_to_null(c: Column | str) -> Column:
    """NULL for NaN, the value otherwise (pandas-style missing values)."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def passes_training_filters(
    total_meters: Column | str = "total_meters",
    price: Column | str = "price",
    rooms_count: Column | str = "rooms_count",
    max_area: float = S.MAX_AREA,
    max_price: int = S.MAX_PRICE,
    sentinel: int = S.ROOMS_SENTINEL,
) -> Column:
    """Area and price within limits and a known room count; NULL or NaN fails (never NULL)."""
    area = nan_to_null(total_meters)
    cond = (area <= F.lit(max_area)) & (_col(price) <= F.lit(max_price)) & (
        _col(rooms_count) != F.lit(sentinel)
    )
    return F.coalesce(cond, F.lit(False))
