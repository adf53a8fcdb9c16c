import os
import shutil

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from brute import apply_row, load_tables, record, refresh
from helpers import norm, rows_of
from kvartal.plans import serving
from kvartal.streaming import ingest, refresh as stream_refresh
from kvartal.streaming import requests as stream_requests


ARRIVAL_ORDER = {"price_requests": "request_id", "listing_rows": "source_file"}


def _split_table(src: str, dst: str, name: str, parts: int) -> None:
    """Copy a table into ``parts`` Parquet files, in arrival order, so a stream sees several arrivals."""
    table = pq.read_table(os.path.join(src, f"{name}.parquet")).sort_by(ARRIVAL_ORDER[name])
    folder = os.path.join(dst, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    chunk = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * chunk, chunk), path)
        # Files arrive in order: the stream source orders files by modification time.
        os.utime(path, (1_700_000_000 + 60 * i, 1_700_000_000 + 60 * i))


def _tables_copy(src: str, dst: str, split: dict[str, int]) -> str:
    os.makedirs(dst, exist_ok=True)
    for name in ["listing_rows", "snapshot_files", "listing_store", "processed_listings", "price_requests", "model_registry"]:
        if name in split:
            _split_table(src, dst, name, split[name])
        else:
            shutil.copyfile(os.path.join(src, f"{name}.parquet"), os.path.join(dst, f"{name}.parquet"))
    return dst


def test_ingest_is_independent_of_batches_and_restarts(spark, odd, scratch):
    whole = ingest.stream_snapshot_ingest(spark, odd, out_dir=os.path.join(scratch, "whole"))
    split_dir = _tables_copy(odd, os.path.join(scratch, "split"), {"listing_rows": 4})
    out = os.path.join(scratch, "pieces")
    first = ingest.stream_snapshot_ingest(spark, split_dir, out_dir=out, max_files=1)
    again = ingest.stream_snapshot_ingest(spark, split_dir, out_dir=out, max_files=1)
    assert rows_of(first.collect()) == rows_of(whole.collect())
    assert again.count() == first.count()


def test_ingested_lines_of_a_file_stay_together(spark, odd, scratch):
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ingest.store_new_lines(spark.read.parquet(os.path.join(odd, "listing_rows.parquet")), 0, scratch)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    stored = spark.read.parquet(f"{scratch}/conformed/v00000000").select("source_file", "_metadata.file_path").distinct()
    assert stored.select("file_path").distinct().count() > 1
    assert stored.count() == stored.select("source_file").distinct().count()


def test_outcome_counts_stream_equals_batch(spark, odd, scratch):
    split_dir = _tables_copy(odd, os.path.join(scratch, "split"), {"price_requests": 3})
    out = os.path.join(scratch, "o")
    streamed = stream_requests.stream_request_outcome_counts(spark, split_dir, out_dir=out, max_files=1)
    batch = serving.request_outcome_counts(spark, odd)
    assert rows_of(streamed.collect()) == rows_of(batch.collect())
    restarted = stream_requests.stream_request_outcome_counts(spark, split_dir, out_dir=out, max_files=1)
    assert rows_of(restarted.collect()) == rows_of(batch.collect())


def test_no_single_task_counts_all_outcomes(spark, scratch, monkeypatch):
    written = []
    monkeypatch.setattr(stream_requests.TB, "commit", lambda df, root, name: written.append(df))
    batch = spark.sql("select date'2026-05-01' day, 'ok' outcome, 'a' user_name, 2L requests")
    stream_requests.update_counts(batch, 0, scratch)
    assert [tuple(r)[1:] for r in written[0].collect()] == [("ok", 2, 1)]
    # The one file is made by a shuffle of finished counts ("true"), not by one task that merges all partitions.
    assert written[0]._jdf.queryExecution().optimizedPlan().toString().startswith("Repartition 1, true")


def test_score_stream_answers_every_request_once(spark, odd, scratch):
    split_dir = _tables_copy(odd, os.path.join(scratch, "split"), {"price_requests": 3})
    out = os.path.join(scratch, "s")
    streamed = stream_requests.score_request_stream(spark, split_dir, out_dir=out, max_files=1)
    again = stream_requests.score_request_stream(spark, split_dir, out_dir=out, max_files=1)
    n = pd.read_parquet(os.path.join(odd, "price_requests.parquet")).shape[0]
    assert streamed.count() == n
    batch = serving.score_price_requests(spark, odd, out_dir=os.path.join(scratch, "b"))
    assert rows_of(streamed.collect()) == rows_of(batch.collect())
    assert streamed.select("request_id").distinct().count() == n
    assert again.count() == n


def _applied_file_by_file(tables: str) -> list:
    """The processed table after applying each file's rows in landing order, row by row."""
    files = pd.read_parquet(os.path.join(tables, "snapshot_files.parquet")).sort_values(["landed_at", "path"])
    rows = pd.read_parquet(os.path.join(tables, "listing_rows.parquet"))
    raw, proc = load_tables(
        pd.read_parquet(os.path.join(tables, "listing_store.parquet")),
        pd.read_parquet(os.path.join(tables, "processed_listings.parquet")),
    )
    by_file = {p: g.sort_values("line_no") for p, g in rows.groupby("source_file")}
    for _, f in files.iterrows():
        for _, r in by_file.get(f["path"], pd.DataFrame()).iterrows():
            apply_row(raw, record(r), f["landed_at"].to_pydatetime())
        refresh(raw, proc)
    return sorted((norm((k, *v.values())) for k, v in proc.items()), key=repr)


def test_incremental_refresh_equals_file_by_file(spark, odd, scratch):
    got = stream_refresh.incremental_listing_refresh(spark, odd, out_dir=os.path.join(scratch, "inc"))
    assert rows_of(got.collect()) == _applied_file_by_file(odd)


def test_incremental_refresh_is_independent_of_arrivals(spark, odd, scratch):
    """Files are cut across arrivals, come out of landing order, partly after a first run, and some rows come twice."""
    tables = os.path.join(scratch, "tables")
    folder = os.path.join(tables, "listing_rows.parquet")
    os.makedirs(folder)
    for name in ["snapshot_files", "listing_store", "processed_listings"]:
        shutil.copyfile(os.path.join(odd, f"{name}.parquet"), os.path.join(tables, f"{name}.parquet"))
    rows = pq.read_table(os.path.join(odd, "listing_rows.parquet"))
    size = rows.num_rows // 5 + 1

    def arrive(i: int, part: pa.Table) -> None:
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (1_700_000_000 + 60 * i, 1_700_000_000 + 60 * i))

    def run() -> list:
        return rows_of(stream_refresh.incremental_listing_refresh(spark, tables, out_dir=os.path.join(scratch, "inc"), max_files=1).collect())

    want = _applied_file_by_file(odd)
    for i in (0, 2, 1):
        arrive(i, rows.slice(i * size, size))
    assert run() != want
    arrive(3, pa.concat_tables([rows.slice(4 * size), rows.slice(0, size)]))
    arrive(4, rows.slice(3 * size, size))
    assert run() == want
    arrive(5, rows.slice(size, size))
    assert run() == want
