"""Conforming, keying, filtering and projecting listing rows."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kvartal import schemas as S
from kvartal.functions import listing as L


def normalize_name(name: str, style: str = "lower") -> str:
    """Trim, turn inner spaces into '_', then lower-case (``lower``) or capitalise (``capitalized``)."""
    base = name.strip().replace(" ", "_")
    if style == "lower":
        return base.lower()
    if style == "capitalized":
        return base[:1].upper() + base[1:].lower()
    raise ValueError(f"unknown naming style {style!r}")


def normalize_column_names(df: DataFrame, style: str = "lower") -> DataFrame:
    """Rename every column by ``normalize_name``; two columns that collide is an error."""
    names = [normalize_name(c, style) for c in df.columns]
    clashes = sorted({n for n in names if names.count(n) > 1})
    if clashes:
        raise ValueError(f"columns collide after normalising: {clashes}")
    return df.toDF(*names)


def conform_schema(
    df: DataFrame, fields: Sequence[tuple[str, T.DataType]] = S.LISTING_FIELDS, keep: Sequence[str] = ()
) -> DataFrame:
    """Select exactly ``fields`` in order: casts present ones, adds absent ones as NULL, drops extras.

    Columns named in ``keep`` (such as keys or bookkeeping columns) are
    carried in front unchanged. NaN in double fields becomes NULL.
    """
    present = set(df.columns)
    cols: list[Column] = [F.col(k) for k in keep]
    for name, dtype in fields:
        if name in present:
            c = F.col(name) if df.schema[name].dataType == dtype else F.col(name).try_cast(dtype)
        else:
            c = F.lit(None).cast(dtype)
        if isinstance(dtype, T.DoubleType):
            c = L.nan_to_null(c)
        cols.append(c.alias(name))
    return df.select(*cols)


def with_listing_keys(df: DataFrame, path: str = "source_file", url: str = "url") -> DataFrame:
    """Add ``segment``, ``snapshot_ts`` and ``url_id`` derived from the landing path and URL."""
    return (
        df.withColumn("segment", L.segment(path))
        .withColumn("snapshot_ts", L.snapshot_ts(path))
        .withColumn(S.KEY, L.listing_id(url))
    )


def stamp_load_date(df: DataFrame, ts: _dt.datetime | Column | None = None) -> DataFrame:
    """Give rows their load time; by default one ``localtimestamp()`` for the whole load."""
    if ts is None:
        ts = F.localtimestamp()
    elif not isinstance(ts, Column):
        ts = F.lit(ts)
    return df.withColumn("load_date", ts.cast("timestamp_ntz"))


def filter_max_area(df: DataFrame, limit: float = S.MAX_AREA, column: str = "total_meters") -> DataFrame:
    """Keep rows whose area is at most ``limit``; NULL and NaN areas are dropped."""
    return df.where(L.nan_to_null(column) <= F.lit(limit))


def filter_max_price(df: DataFrame, limit: int = S.MAX_PRICE, column: str = "price") -> DataFrame:
    """Keep rows priced at most ``limit``; no lower bound; NULL prices are dropped."""
    return df.where(F.col(column) <= F.lit(limit))


def filter_known_rooms(
    df: DataFrame, sentinel: int = S.ROOMS_SENTINEL, keep_null: bool = False, column: str = "rooms_count"
) -> DataFrame:
    """Drop the room-count sentinel; NULL room counts are kept only with ``keep_null``."""
    if keep_null:
        return df.where(~F.col(column).eqNullSafe(F.lit(sentinel)))
    return df.where(F.col(column) != F.lit(sentinel))


def filter_training_rows(df: DataFrame) -> DataFrame:
    """Area <= 90, price <= 55 million and a known room count, as one predicate."""
    return df.where(L.passes_training_filters())


def project_training_columns(df: DataFrame, keys: Iterable[str] = ()) -> DataFrame:
    """The key columns asked for, then the four features and the price."""
    return df.select(*keys, *S.TRAINING_COLUMNS)


def complete_training_rows(df: DataFrame) -> DataFrame:
    """Rows whose four features and price are all present (what a model can fit on)."""
    cond = F.lit(True)
    for c in S.TRAINING_COLUMNS:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    return df.where(cond)


def union_snapshots(*dfs: DataFrame) -> DataFrame:
    """Concatenate by column name, keeping duplicates and padding missing columns with NULL."""
    if not dfs:
        raise ValueError("nothing to union")
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
