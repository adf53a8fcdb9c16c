import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from brute import apply_row, load_tables, record, refresh
from helpers import norm
from kvartal import schemas as S
from kvartal.operators import merge as M
from kvartal.plans import tables as TB
from kvartal.sources import loads as LD

DAY1 = dt.datetime(2025, 5, 11)
DAY2 = dt.datetime(2025, 5, 12)


def _rows(spark, rows, day_label):
    # Made-up listing rows: (url_id, author, floor, total_meters, price), all with valid room counts.
    data = [(k, a, f, float(m), None if p is None else int(p), 2, i, day_label) for i, (k, a, f, m, p) in enumerate(rows)]
    df = spark.createDataFrame(
        data, "url_id long, author string, floor int, total_meters double, price long, rooms_count int, seq int, day string"
    )
    for name, dtype in S.LISTING_FIELDS:
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast(dtype))
    return df


def _empty_raw(spark):
    return spark.createDataFrame([], S.RAW_TABLE_SCHEMA)


def _empty_processed(spark):
    return spark.createDataFrame([], S.PROCESSED_TABLE_SCHEMA)


def test_two_day_load_matches_worked_example(spark):
    day1 = _rows(spark, [(1, "a", 3, 50, 10_000_000), (1, "b", 4, 51, 11_000_000), (2, "c", 5, 60, 20_000_000)], "1")
    batch1 = M.prepare_batch(day1, F.col("day"), F.struct("day", "seq"), F.lit(DAY1))
    raw1, proc1 = M.apply_steps(_empty_raw(spark), _empty_processed(spark), batch1, "1")
    raw1, proc1 = raw1.cache(), proc1.cache()
    got = {r["url_id"]: (r["author"], r["floor"], r["total_meters"], r["price"]) for r in raw1.collect()}
    assert got == {1: ("b", 3, 51.0, 11_000_000), 2: ("c", 5, 60.0, 20_000_000)}
    assert {r["url_id"]: r["price"] for r in proc1.collect()} == {1: 11_000_000, 2: 20_000_000}

    day2 = _rows(spark, [(1, None, 9, 52, 12_000_000), (2, "c", 5, 60, 60_000_000)], "2")
    batch2 = M.prepare_batch(day2, F.col("day"), F.struct("day", "seq"), F.lit(DAY2))
    raw2, proc2 = M.apply_steps(raw1, proc1, batch2, "2")
    got = {r["url_id"]: (r["author"], r["floor"], r["total_meters"], r["price"], r["load_date"]) for r in raw2.collect()}
    assert got == {1: (None, 3, 52.0, 12_000_000, DAY1), 2: ("c", 5, 60.0, 60_000_000, DAY1)}
    assert {r["url_id"]: r["price"] for r in proc2.collect()} == {1: 12_000_000, 2: 20_000_000}


def test_steps_at_once_equal_steps_one_by_one(spark):
    # Made-up rows over three steps; key 1 passes, then fails, then passes again; key 3 only fails.
    spec = {
        "1": [(1, "a", 3, 50, 10_000_000), (3, "x", 2, 95, 1_000_000)],
        "2": [(1, "b", 3, 99, 12_000_000), (2, "c", 4, 40, 9_000_000)],
        "3": [(2, "d", 4, 41, 70_000_000), (1, "e", 3, 60, 13_000_000), (1, "f", 3, 61, None)],
    }
    frames = {s: _rows(spark, rows, s) for s, rows in spec.items()}
    start_raw = spark.createDataFrame(
        [(2, DAY1, *[None] * 18)], S.RAW_TABLE_SCHEMA
    ).withColumn("total_meters", F.lit(30.0)).withColumn("price", F.lit(5_000_000).cast("long")).withColumn(
        "rooms_count", F.lit(4)
    )
    start_proc = spark.createDataFrame([(2, 4, None, None, 29.0, 4_000_000), (7, 1, 1, 5, 20.0, 1)], S.PROCESSED_TABLE_SCHEMA)

    raw, proc = start_raw, start_proc
    for s in sorted(spec):
        b = M.prepare_batch(frames[s], F.col("day"), F.struct("day", "seq"), F.lit(DAY2))
        raw, proc = M.apply_steps(raw, proc, b, s)
        raw, proc = raw.cache(), proc.cache()
    whole = frames["1"].unionByName(frames["2"]).unionByName(frames["3"])
    b = M.prepare_batch(whole, F.col("day"), F.struct("day", "seq"), F.lit(DAY2))
    raw_all, proc_all = M.apply_steps(start_raw, start_proc, b, "1")
    key = repr
    assert sorted(map(tuple, raw.collect()), key=repr) == sorted(map(tuple, raw_all.collect()), key=repr)
    assert sorted(map(tuple, proc.collect()), key=key) == sorted(map(tuple, proc_all.collect()), key=key)
    got = {r["url_id"]: r["price"] for r in proc_all.collect()}
    assert got == {1: 10_000_000, 2: 9_000_000, 7: 1}


def test_upsert_raw_listings_matches_row_by_row(spark, odd, scratch):
    load_ts = dt.datetime(2026, 7, 1)
    out = TB.upsert_raw_listings(spark, odd, load_ts=load_ts, out_dir=scratch)
    rows = pd.read_parquet(os.path.join(odd, "listing_rows.parquet"))
    raw, _ = load_tables(
        pd.read_parquet(os.path.join(odd, "listing_store.parquet")),
        pd.read_parquet(os.path.join(odd, "processed_listings.parquet")),
    )
    for _, r in rows.iterrows():
        apply_row(raw, record(r), load_ts)
    want = sorted(
        (norm((k, v["load_date"].to_pydatetime() if hasattr(v["load_date"], "to_pydatetime") else v["load_date"],
               *[v[c] for c in S.LISTING_COLUMNS])) for k, v in raw.items()),
        key=repr,
    )
    got = sorted((norm(tuple(r)) for r in out.collect()), key=repr)
    assert len(got) == len(want)
    assert got == want


def test_refresh_listing_tables_matches_row_by_row_and_replays(spark, odd, scratch):
    load_ts = dt.datetime(2026, 7, 1)
    out = TB.refresh_listing_tables(spark, odd, load_ts=load_ts, out_dir=scratch)
    rows = pd.read_parquet(os.path.join(odd, "listing_rows.parquet"))
    raw, proc = load_tables(
        pd.read_parquet(os.path.join(odd, "listing_store.parquet")),
        pd.read_parquet(os.path.join(odd, "processed_listings.parquet")),
    )
    for _, r in rows.iterrows():
        apply_row(raw, record(r), load_ts)
    refresh(raw, proc)
    want = sorted((norm((k, *v.values())) for k, v in proc.items()), key=repr)
    got = sorted((norm(tuple(r)) for r in out.collect()), key=repr)
    assert got == want

    # Replaying the same batch on the result changes nothing.
    keyed = TB._landed(spark, odd)
    batch = M.prepare_batch(keyed, F.lit("0"), F.col("_stored"), F.lit(load_ts))
    raw_once = spark.read.parquet(f"{scratch}/raw/v00000000")
    raw_twice, proc_twice = M.apply_steps(raw_once, out, batch, "0")
    assert sorted(map(tuple, proc_twice.collect()), key=repr) == sorted(map(tuple, out.collect()), key=repr)
    assert raw_twice.exceptAll(M.conform_raw(raw_once)).count() == 0


def test_daily_load_and_replay_match_day_by_day(spark, odd, scratch):
    files = pd.read_parquet(os.path.join(odd, "snapshot_files.parquet"))
    files["segment"] = files["path"].str.rsplit("/", n=1).str[-1].str.split("_").str[0]
    files["day"] = files["landed_at"].dt.normalize()
    rows = pd.read_parquet(os.path.join(odd, "listing_rows.parquet"))
    joined = rows.merge(files[["path", "landed_at", "segment", "day"]], left_on="source_file", right_on="path")
    joined = joined[joined["segment"].isin(["1", "2", "3"])]
    raw, proc = load_tables(
        pd.read_parquet(os.path.join(odd, "listing_store.parquet")),
        pd.read_parquet(os.path.join(odd, "processed_listings.parquet")),
    )
    for day in sorted(files["day"].unique()):
        todays = joined[joined["day"] == day].sort_values(["segment", "landed_at", "source_file", "line_no"])
        for _, r in todays.iterrows():
            apply_row(raw, record(r), pd.Timestamp(day).to_pydatetime())
        refresh(raw, proc)
    want = sorted((norm((k, *v.values())) for k, v in proc.items()), key=repr)
    got = TB.replay_daily_batches(spark, odd, days_per_unit=40, out_dir=scratch)
    assert sorted((norm(tuple(r)) for r in got.collect()), key=repr) == want
    again = TB.replay_daily_batches(spark, odd, days_per_unit=40, out_dir=scratch)
    assert again.count() == got.count()


def _python_day_load(odd, day):
    files = pd.read_parquet(os.path.join(odd, "snapshot_files.parquet"))
    files["segment"] = files["path"].str.rsplit("/", n=1).str[-1].str.split("_").str[0]
    files["day"] = files["landed_at"].dt.date
    rows = pd.read_parquet(os.path.join(odd, "listing_rows.parquet"))
    joined = rows.merge(files[["path", "landed_at", "segment", "day"]], left_on="source_file", right_on="path")
    todays = joined[(joined["day"] == day) & joined["segment"].isin(["1", "2", "3"])]
    raw, proc = load_tables(
        pd.read_parquet(os.path.join(odd, "listing_store.parquet")),
        pd.read_parquet(os.path.join(odd, "processed_listings.parquet")),
    )
    load_ts = dt.datetime.combine(day, dt.time())
    for _, r in todays.sort_values(["segment", "landed_at", "source_file", "line_no"]).iterrows():
        apply_row(raw, record(r), load_ts)
    return raw, proc


def test_daily_load_and_refresh_match_row_by_row(spark, odd, scratch):
    day = TB.latest_landing_day(spark, odd)
    raw, proc = _python_day_load(odd, day)
    got_raw = TB.load_daily_listing_batch(spark, odd, run_date=day, out_dir=os.path.join(scratch, "load"))
    want_raw = sorted(
        (norm((k, v["load_date"].to_pydatetime() if hasattr(v["load_date"], "to_pydatetime") else v["load_date"],
               *[v[c] for c in S.LISTING_COLUMNS])) for k, v in raw.items()),
        key=repr,
    )
    assert sorted((norm(tuple(r)) for r in got_raw.collect()), key=repr) == want_raw
    loads = LD.open_tables(spark, os.path.join(scratch, "load")).of("load")
    assert [c.label for c in loads] == sorted({c.label for c in loads}) and len(loads) == 3

    refresh(raw, proc)
    got = TB.daily_refresh_and_retrain(spark, odd, run_date=day, out_dir=os.path.join(scratch, "daily"))
    want = sorted((norm((k, *v.values())) for k, v in proc.items()), key=repr)
    assert sorted((norm(tuple(r)) for r in got.collect()), key=repr) == want
    assert os.listdir(os.path.join(scratch, "daily", "models"))[0].startswith("model_")


def test_replay_resumes_after_a_stop(spark, odd, scratch, monkeypatch):
    whole = TB.replay_daily_batches(spark, odd, days_per_unit=60, out_dir=os.path.join(scratch, "whole"))
    calls = {"n": 0}
    original = LD._commit

    def stop_on_fifth_commit(*args, **kwargs):
        calls["n"] += 1
        if calls["n"] == 5:
            raise RuntimeError("stopped")  # made-up interruption for the test
        return original(*args, **kwargs)

    out = os.path.join(scratch, "resumed")
    monkeypatch.setattr(LD, "_commit", stop_on_fifth_commit)
    with pytest.raises(RuntimeError, match="stopped"):
        TB.replay_daily_batches(spark, odd, days_per_unit=30, out_dir=out)
    monkeypatch.setattr(LD, "_commit", original)
    done = [c.kind for c in LD.open_tables(spark, out).commits]
    assert done == ["load", "refresh"] * 2
    resumed = TB.replay_daily_batches(spark, odd, days_per_unit=30, out_dir=out)
    assert [c.kind for c in LD.open_tables(spark, out).commits][:4] == done
    assert sorted(map(tuple, resumed.collect()), key=repr) == sorted(map(tuple, whole.collect()), key=repr)


def test_tasks_read_small_parts_of_a_table(spark, odd, scratch):
    """A merge sorts all rows that a task has read, so a task must not get too many."""
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    TB.upsert_raw_listings(spark, odd, out_dir=scratch)
    assert int(spark.conf.get("spark.sql.files.maxPartitionBytes").rstrip("b")) <= 32 * 2**20
