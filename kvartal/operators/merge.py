"""Keyed merges that keep the raw and processed listing tables up to date.

The raw table holds one row per ``url_id``. A batch of landed rows is folded
in with these rules:

* a key new to the table takes every field from its first batch row, except
  author, price and area, which come from its last; its ``load_date`` is the
  load time of the step that first brought it;
* a known key gets author, price and area from its last batch row, NULLs
  included, and keeps everything else, ``load_date`` too.

After each load step, every raw row that passes the training filters
overwrites (or inserts) its processed row; processed rows without a passing
raw row keep their old values.

Applying a batch made of several ordered steps (files, days) one at a time
gives the same raw table as applying it at once, and the processed table
equals, per key, the last raw state that passed the filters at the end of any
step. ``apply_steps`` computes both as a handful of aggregates and joins
keyed by ``url_id``, so no step loop and no per-key collection is needed; a
hot key is collapsed by partial aggregation before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kvartal import schemas as S
from kvartal.functions import listing as L

FIXED_COLUMNS = [c for c in S.LISTING_COLUMNS if c not in S.UPDATED_ON_CONFLICT]
STATE_COLUMNS = ["rooms_count", "floor", "floors_count", "total_meters", "price"]


def _collapse(rows: DataFrame, key: str) -> DataFrame:
    """Per key: first row's fixed fields and load date, last row's updated fields, first step."""
    return rows.groupBy(key).agg(
        F.min_by(F.struct(*FIXED_COLUMNS, F.col("_load_date").alias("load_date")), F.col("_order")).alias("_first"),
        F.max_by(F.struct(*S.UPDATED_ON_CONFLICT), F.col("_order")).alias("_last"),
        F.min("_step").alias("_first_step"),
    )


def _merge_raw(raw: DataFrame, collapsed: DataFrame, key: str) -> DataFrame:
    joined = raw.withColumn("_in_raw", F.lit(True)).join(collapsed, key, "full")
    in_raw = F.coalesce(F.col("_in_raw"), F.lit(False))
    in_batch = F.col("_first_step").isNotNull()
    cols: list[Column] = [F.col(key), F.when(in_raw, F.col("load_date")).otherwise(F.col("_first.load_date")).alias("load_date")]
    for c in S.LISTING_COLUMNS:
        if c in S.UPDATED_ON_CONFLICT:
            cols.append(F.when(in_batch, F.col(f"_last.{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.when(in_raw, F.col(c)).otherwise(F.col(f"_first.{c}")).alias(c))
    return joined.select(*cols)


def prepare_batch(rows: DataFrame, step: Column, order: Column, load_date: Column) -> DataFrame:
    """Attach the bookkeeping columns ``apply_steps`` expects to conformed batch rows.

    ``step`` names the load step a row belongs to and must sort the steps in
    the order they are applied (a string); ``order`` orders rows within the
    whole batch consistently with the steps; ``load_date`` is the load time
    of the row's step.
    """
    return rows.withColumn("_step", step).withColumn("_order", order).withColumn(
        "_load_date", load_date.cast("timestamp_ntz")
    )


def upsert_raw(raw: DataFrame, batch: DataFrame, key: str = S.KEY) -> DataFrame:
    """Fold a prepared batch into the raw table (one row per key)."""
    return _merge_raw(conform_raw(raw), _collapse(batch, key), key)


def conform_raw(raw: DataFrame) -> DataFrame:
    """The raw table's columns in order, NaN as NULL."""
    return raw.select(
        F.col(S.KEY).cast("bigint").alias(S.KEY),
        F.col("load_date").cast("timestamp_ntz").alias("load_date"),
        *[
            (L.nan_to_null(F.col(n)) if n in S.DOUBLE_COLUMNS else F.col(n).cast(t)).alias(n)
            for n, t in S.LISTING_FIELDS
        ],
    )


def upsert_processed(processed: DataFrame, updates: DataFrame, key: str = S.KEY) -> DataFrame:
    """Insert new keys and overwrite all value columns of known ones; never delete."""
    cols = [key, *STATE_COLUMNS]
    updates = updates.select(*cols)
    return processed.select(*cols).join(updates, key, "left_anti").unionByName(updates)


def refresh_processed(raw: DataFrame, processed: DataFrame, key: str = S.KEY) -> DataFrame:
    """Upsert every raw row passing the filters (the newest per key) into the processed table."""
    candidates = (
        conform_raw(raw)
        .where(L.passes_training_filters())
        .groupBy(key)
        .agg(F.max_by(F.struct(*STATE_COLUMNS), F.col("load_date")).alias("_s"))
        .select(key, "_s.*")
    )
    return upsert_processed(processed, candidates, key)


def collapse_batch(batch: DataFrame, key: str = S.KEY) -> DataFrame:
    """Per key of a prepared batch: first row's fixed fields and load date, last row's updates, first step."""
    return _collapse(batch, key)


def merge_collapsed(raw: DataFrame, collapsed: DataFrame, key: str = S.KEY) -> DataFrame:
    """The raw table after folding in a collapsed batch."""
    return _merge_raw(conform_raw(raw), collapsed, key)


def refresh_after_steps(
    raw_before: DataFrame,
    raw_after: DataFrame,
    processed: DataFrame,
    batch: DataFrame,
    collapsed: DataFrame,
    first_step: str | None,
    key: str = S.KEY,
) -> DataFrame:
    """The processed table after every step of a batch, each followed by a full refresh.

    Per key, the candidate states are the raw state at the end of each step
    that touched it (fixed fields from ``raw_after``, updated fields from the
    step's last row) and, when some step ran before the key's first one, its
    state before the batch. The last passing state overwrites the processed
    row; keys with none keep theirs.
    """
    per_step = batch.groupBy(key, "_step").agg(
        F.max_by(F.struct(*S.UPDATED_ON_CONFLICT), F.col("_order")).alias("_s")
    )
    fixed = raw_after.select(key, "rooms_count", "floor", "floors_count")
    step_states = per_step.join(fixed, key).select(
        key,
        "_step",
        "rooms_count",
        "floor",
        "floors_count",
        F.col("_s.total_meters").alias("total_meters"),
        F.col("_s.price").alias("price"),
    )
    before = conform_raw(raw_before).join(collapsed.select(key, "_first_step"), key, "left")
    if first_step is None:
        before = before.where(F.lit(False))
    else:
        before = before.where(F.col("_first_step").isNull() | (F.col("_first_step") > F.lit(first_step)))
    before_states = before.select(key, F.lit("").alias("_step"), *STATE_COLUMNS)
    candidates = (
        step_states.unionByName(before_states)
        .where(L.passes_training_filters())
        .groupBy(key)
        .agg(F.max_by(F.struct(*STATE_COLUMNS), F.col("_step")).alias("_s"))
        .select(key, "_s.*")
    )
    return upsert_processed(processed, candidates, key)


def apply_steps(
    raw: DataFrame, processed: DataFrame, batch: DataFrame, first_step: str | None, key: str = S.KEY
) -> tuple[DataFrame, DataFrame]:
    """Apply a prepared batch of ordered steps; returns the new raw and processed tables.

    ``first_step`` is the smallest ``_step`` value of the batch (the caller
    knows it or computes it with one aggregate). Jobs that write both tables
    should use ``collapse_batch``, ``merge_collapsed`` and
    ``refresh_after_steps`` with the collapse and the new raw table read back
    from storage, so the batch is collapsed once.
    """
    collapsed = _collapse(batch, key)
    new_raw = _merge_raw(conform_raw(raw), collapsed, key)
    return new_raw, refresh_after_steps(raw, new_raw, processed, batch, collapsed, first_step, key)


def commit_steps(
    raw: DataFrame,
    processed: DataFrame,
    batch: DataFrame,
    first_step: str | None,
    stage_dir: str,
    raw_target: str,
    processed_target: str,
    key: str = S.KEY,
) -> tuple[DataFrame, DataFrame]:
    """Apply a prepared batch and write both tables, collapsing the batch once.

    The collapse is written below ``stage_dir`` and the new raw table to
    ``raw_target`` before the processed table is computed from them and
    written to ``processed_target``; both tables are returned as read back.
    """
    from kvartal.sources.tables import write_once

    spark = batch.sparkSession
    collapsed = spark.read.parquet(write_once(_collapse(batch, key), f"{stage_dir}/collapsed"))
    new_raw = spark.read.parquet(write_once(_merge_raw(conform_raw(raw), collapsed, key), raw_target))
    write_once(refresh_after_steps(raw, new_raw, processed, batch, collapsed, first_step, key), processed_target)
    return new_raw, spark.read.parquet(processed_target)


def orphans(child: DataFrame, parent: DataFrame, key: str = S.KEY) -> DataFrame:
    """Child rows whose key has no equal key in the parent (NULL keys always orphaned)."""
    return child.join(parent.select(key).distinct(), key, "left_anti")


def key_violations(
    df: DataFrame, table_name: str, column: str, allow_null: bool = False
) -> DataFrame:
    """Repeated values of ``column`` and, unless allowed, NULL ones.

    Columns: table_name, column_name, value (as text), kind ('null_key' or
    'duplicate'), rows.
    """
    counted = df.groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("rows"))
    dup = counted.where(F.col("_v").isNotNull() & (F.col("rows") > 1)).select(
        F.col("_v").cast("string").alias("value"), F.lit("duplicate").alias("kind"), "rows"
    )
    out = dup
    if not allow_null:
        nulls = counted.where(F.col("_v").isNull()).select(
            F.lit(None).cast("string").alias("value"), F.lit("null_key").alias("kind"), "rows"
        )
        out = out.unionByName(nulls)
    return out.select(
        F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), "value", "kind", "rows"
    )


def batch_first_step(batch: DataFrame) -> str | None:
    """Smallest ``_step`` of a prepared batch (one scalar aggregate)."""
    return batch.agg(F.min("_step")).first()[0]


def sortable_time(ts: Column) -> Column:
    """Fixed-width text of a timestamp, so text order is time order."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS")


def step_key(*parts: Column) -> Column:
    """A string that sorts steps in application order from ordered text parts."""
    return F.concat_ws("|", *parts)
