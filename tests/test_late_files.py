"""Files that land, are registered or get more lines after a first run: a rerun equals a run over all files at once."""

import datetime as dt
import os
import shutil

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from helpers import rows_of
from kvartal.plans import tables
from kvartal.sources import loads
from kvartal.streaming import refresh


@pytest.fixture
def growing(odd, scratch):
    """A copy of the tables whose landed files and rows can be replaced."""
    folder = os.path.join(scratch, "tables")
    os.makedirs(folder)
    for name in ["listing_rows", "snapshot_files", "listing_store", "processed_listings"]:
        shutil.copyfile(os.path.join(odd, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    return folder


def keep(odd, folder, name, mask):
    table = pq.read_table(os.path.join(odd, f"{name}.parquet"))
    pq.write_table(table.filter(mask(table)), os.path.join(folder, f"{name}.parquet"))


def files_of_newest_day(odd):
    files = pq.read_table(os.path.join(odd, "snapshot_files.parquet")).to_pylist()
    chosen = [f for f in files if f["path"].rsplit("/", 1)[-1].split("_")[0] in "123"]
    by_day = {}
    for f in chosen:
        by_day.setdefault(f["landed_at"].date(), []).append(f["path"])
    day = max((d for d in by_day if len(by_day[d]) > 1), key=lambda d: (len(by_day[d]), d))
    return day, sorted(by_day[day])


def test_daily_load_adds_files_of_the_same_day(spark, odd, growing, scratch):
    day, paths = files_of_newest_day(odd)
    want = tables.load_daily_listing_batch(spark, odd, day)
    keep(odd, growing, "snapshot_files", lambda t: pc.invert(pc.is_in(t["path"], pa.array(paths[:1]))))
    out = os.path.join(scratch, "out")
    assert rows_of(tables.load_daily_listing_batch(spark, growing, day, out_dir=out).collect()) != rows_of(want.collect())
    keep(odd, growing, "snapshot_files", lambda t: pc.is_valid(t["path"]))
    assert rows_of(tables.load_daily_listing_batch(spark, growing, day, out_dir=out).collect()) == rows_of(want.collect())
    done = len(loads.open_tables(spark, out).commits)
    assert rows_of(tables.load_daily_listing_batch(spark, growing, day, out_dir=out).collect()) == rows_of(want.collect())
    assert len(loads.open_tables(spark, out).commits) == done


@pytest.mark.parametrize("compact_after", [0, 1000])
def test_backfill_adds_late_files_and_days(spark, odd, growing, scratch, monkeypatch, compact_after):
    """First every third file is missing, some with the oldest landing times, and half of the lines of another."""
    monkeypatch.setattr(loads.compact, "__defaults__", (compact_after,))
    want = tables.replay_daily_batches(spark, odd, days_per_unit=200)
    names = sorted(r["path"] for r in pq.read_table(os.path.join(odd, "snapshot_files.parquet")).to_pylist())
    missing = pa.array(names[::3])
    keep(odd, growing, "snapshot_files", lambda t: pc.invert(pc.is_in(t["path"], missing)))
    keep(odd, growing, "listing_rows", lambda t: pc.or_(pc.greater(t["line_no"], 5), pc.not_equal(t["source_file"], names[1])))
    out = os.path.join(scratch, "out")
    first = tables.replay_daily_batches(spark, growing, days_per_unit=200, out_dir=out)
    assert rows_of(first.collect()) != rows_of(want.collect())
    shutil.copyfile(os.path.join(odd, "snapshot_files.parquet"), os.path.join(growing, "snapshot_files.parquet"))
    shutil.copyfile(os.path.join(odd, "listing_rows.parquet"), os.path.join(growing, "listing_rows.parquet"))
    assert rows_of(tables.replay_daily_batches(spark, growing, days_per_unit=200, out_dir=out).collect()) == rows_of(want.collect())


def test_tables_can_be_read_as_of_any_day(spark, odd, growing, scratch):
    out = os.path.join(scratch, "all")
    tables.replay_daily_batches(spark, odd, days_per_unit=200, out_dir=out)
    day = dt.date(2026, 5, 1)
    keep(odd, growing, "snapshot_files", lambda t: pc.less(t["landed_at"], dt.datetime(2026, 5, 2)))
    part = os.path.join(scratch, "part")
    tables.replay_daily_batches(spark, growing, days_per_unit=200, out_dir=part)
    whole, until = loads.open_tables(spark, out), loads.open_tables(spark, part)
    for read in (loads.read_raw, loads.read_processed):
        assert rows_of(read(whole, day.isoformat()).collect()) == rows_of(read(until).collect())


def test_incremental_refresh_applies_files_registered_late(spark, odd, growing, scratch):
    want = refresh.incremental_listing_refresh(spark, odd)
    names = sorted(r["path"] for r in pq.read_table(os.path.join(odd, "snapshot_files.parquet")).to_pylist())
    missing = pa.array(names[::4])
    keep(odd, growing, "snapshot_files", lambda t: pc.invert(pc.is_in(t["path"], missing)))
    out = os.path.join(scratch, "out")
    assert rows_of(refresh.incremental_listing_refresh(spark, growing, out_dir=out).collect()) != rows_of(want.collect())
    shutil.copyfile(os.path.join(odd, "snapshot_files.parquet"), os.path.join(growing, "snapshot_files.parquet"))
    assert rows_of(refresh.incremental_listing_refresh(spark, growing, out_dir=out).collect()) == rows_of(want.collect())


def test_a_load_writes_in_proportion_to_its_rows(spark, odd, scratch):
    day, _ = files_of_newest_day(odd)
    tables.load_daily_listing_batch(spark, odd, day, out_dir=scratch)
    brought = loads._changes(loads.open_tables(spark, scratch)).count()
    rows = tables.landed_files(spark, odd).where(f"landed_day = '{day}' and segment in ('1', '2', '3')")
    assert 0 < brought <= spark.read.parquet(f"{odd}/listing_rows.parquet").join(rows, rows["path"] == tables.F.col("source_file")).count()
    assert len(os.listdir(os.path.join(scratch, "raw"))) == 1


def test_a_backfill_reads_the_landed_rows_once(spark, odd, scratch):
    tables.replay_daily_batches(spark, odd, days_per_unit=60, out_dir=scratch)
    brought = loads.open_tables(spark, scratch).of("load")
    assert len(brought) > 1
    assert len({c.path for c in brought}) == 1


def test_changes_of_a_file_stay_together(spark, odd, scratch):
    """They are worked out where the lines of the file meet, without a second shuffle."""
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    day, _ = files_of_newest_day(odd)
    empty = loads.Tables(spark, scratch, [])
    rows = tables._landed(spark, odd).drop("_stored")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        held = loads.load_files(empty, rows, tables.F.col("source_file"), tables.F.col("source_file"), tables.F.lit(day))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    stored = loads._changes(held).select("source_file", "_metadata.file_path").distinct()
    assert stored.select("file_path").distinct().count() > 1
    assert stored.count() == stored.select("source_file").distinct().count()
