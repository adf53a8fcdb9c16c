import csv
import os
import re

import pytest
from pyspark.sql import functions as F

from helpers import rows_of
from kvartal import schemas as S
from kvartal import session
from kvartal.plans import collect
from kvartal.sources import landing


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_scan_binds_by_name(spark, scratch):
    # Made-up snapshot files: one in the usual order, one reordered with respelled names and a
    # missing field, one note file without listing fields.
    full = ",".join(S.LISTING_COLUMNS)
    values = [" ID 1 ", "agent", "https://x.example/flat/11/", "Город", "sale", "flat", "3", "9", "2", "50.5",
              "", "-1", "12000000", "Центр", "Улица, 5", "7А", "", "ЖК"]
    _write(f"{scratch}/landing/c1/2_2025-05-11_12-00.csv", full + "\n" + ",".join(f'"{v}"' for v in values) + "\n")
    _write(
        f"{scratch}/landing/c2/3_2025-05-12_12-00.csv",
        "Price,Url,Floors count,Floor, Rooms count ,Total meters\n"
        "9000000,https://x.example/flat/12,5,6,1,3.0\n"
        "7000000,https://x.example/flat/13,5,2,1,30\n",
    )
    _write(f"{scratch}/landing/notes.csv", "note,comment\nhello,world\n")
    rows = {(r["source_file"], r["line_no"]): r for r in landing.scan_snapshots(spark, f"{scratch}/landing").collect()}
    assert set(rows) == {
        ("c1/2_2025-05-11_12-00.csv", 1),
        ("c2/3_2025-05-12_12-00.csv", 1),
        ("c2/3_2025-05-12_12-00.csv", 2),
    }
    first = rows[("c1/2_2025-05-11_12-00.csv", 1)]
    assert first["author"] == " ID 1 " and first["street"] == "Улица, 5" and first["price_per_month"] is None
    assert first["commissions"] == -1.0 and first["floor"] == 3 and first["total_meters"] == 50.5
    second = rows[("c2/3_2025-05-12_12-00.csv", 1)]
    assert (second["price"], second["floors_count"], second["floor"], second["rooms_count"]) == (9_000_000, 5, 6, 1)
    assert second["total_meters"] == 3.0 and second["author"] is None and second["district"] is None
    assert rows[("c2/3_2025-05-12_12-00.csv", 2)]["floor"] == 2


def test_scan_rejects_colliding_names(spark, scratch):
    _write(f"{scratch}/landing/1_2025-05-11_12-00.csv", "Floor,floor\n1,2\n")
    with pytest.raises(Exception, match="names collide"):
        landing.scan_snapshots(spark, f"{scratch}/landing").collect()


def test_files_without_listing_fields_never_stop_the_scan(spark, scratch):
    # Made-up files of another kind: repeated names, and more columns than a snapshot can have.
    _write(f"{scratch}/landing/notes.csv", "note,Note,note\na,b,c\n")
    _write(f"{scratch}/landing/wide.csv", ",".join(f"x{i}" for i in range(300)) + "\n" + ",".join("1" * 300) + "\n")
    _write(f"{scratch}/landing/empty.csv", "")
    _write(f"{scratch}/landing/1_2025-05-11_12-00.csv", "price," + ",".join(f"x{i}" for i in range(20)) + "\n5\n")
    assert [(r["source_file"], r["price"]) for r in landing.scan_snapshots(spark, f"{scratch}/landing").collect()] == [("1_2025-05-11_12-00.csv", 5)]
    _write(f"{scratch}/landing/2_2025-05-11_12-00.csv", "price," + ",".join(f"x{i}" for i in range(99)) + ",url\n5\n")
    with pytest.raises(Exception, match="more than 64 fields"):
        landing.scan_snapshots(spark, f"{scratch}/landing").collect()


def test_scan_reads_quoted_headers_long_files_and_odd_names(spark, scratch):
    # Made-up snapshots: a quoted header, names with blanks and signs, and Cyrillic text over 64 KiB.
    lines = "".join(f"Автор {i},https://x.example/flat/{i},{i}\n" for i in range(1, 3001))
    _write(f"{scratch}/landing/1 room+a%_2025-05-11_12-00.csv", '"author","url","price"\n' + lines)
    _write(f"{scratch}/landing/2_2025-05-11_12-00.csv", "x,author,price\n1,Я" + "я" * 70_000 + ",5\n")
    rows = landing.scan_snapshots(spark, f"{scratch}/landing")
    first = rows.where("source_file = '1 room+a%_2025-05-11_12-00.csv'").orderBy("line_no").collect()
    assert [(r["line_no"], r["author"], r["price"]) for r in first] == [(i, f"Автор {i}", i) for i in range(1, 3001)]
    (other,) = rows.where("source_file = '2_2025-05-11_12-00.csv'").collect()
    assert len(other["author"]) == 70_001 and other["price"] == 5 and other["url"] is None


def test_scan_reads_each_file_in_one_task(spark, scratch):
    # A made-up snapshot with an empty line, a short line, a long one and a line break inside a value.
    _write(f"{scratch}/landing/1_2025-05-11_12-00.csv", 'url,price,street\nu1,1\n\nu2,2,"a\n""b""",x\n,3,\n')
    rows = landing.scan_snapshots(spark, f"{scratch}/landing")
    assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()
    got = [(r["line_no"], r["url"], r["price"], r["street"]) for r in rows.collect()]
    assert got == [(1, "u1", 1, None), (2, "u2", 2, 'a\n"b"'), (3, None, 3, None)]


def test_collected_snapshots_read_back_unchanged(spark, odd, scratch):
    out = collect.collect_listing_snapshots(spark, odd, out_dir=scratch)
    records = collect.scoped_records(landing.read_table(spark, odd, "listing_rows"))
    expected = landing.conform_landed(records, keep=("file_name",)).select("file_name", *S.LISTING_COLUMNS)
    back = landing.read_snapshots(spark, f"{scratch}/snapshots")
    for name in S.DOUBLE_COLUMNS:
        back = back.withColumn(name, F.when(F.isnan(name), None).otherwise(F.col(name)))
    assert rows_of(back.collect()) == rows_of(expected.collect())
    assert out.agg(F.sum("rows")).first()[0] == expected.count()
    names = {name for (name,) in out.select("file_name").collect()}
    assert names == {n for n in os.listdir(f"{scratch}/snapshots") if n.endswith(".csv") and not n.startswith(".")}
    assert all(re.fullmatch(r"[1-4]_\d{4}-\d\d-\d\d_\d\d-\d\d\.csv", n) for n in names)


def test_a_task_reads_many_small_snapshots(spark, scratch):
    # Made-up snapshots of one line each.
    for i in range(200):
        _write(f"{scratch}/landing/1_{i}.csv", f"url,price\nhttps://x.example/flat/{i},{i}\n")
    session.configure(spark)
    rows = landing.scan_snapshots(spark, f"{scratch}/landing")
    assert rows.count() == 200
    assert spark.read.text(f"{scratch}/landing").rdd.getNumPartitions() <= 8


def test_snapshots_are_written_whole_and_in_order(spark, scratch):
    # Made-up listings, with text that needs quotes.
    given = [("b.csv", f"{'ab'[i % 2]}.csv", i, f'Дом "{i}",\nкв. 1') for i in range(20)]
    df = spark.createDataFrame(given, "file_name string, source_file string, line_no int, street string").repartition(5)
    rows = df.select("*", *[F.lit(None).cast(t).alias(n) for n, t in S.LISTING_FIELDS if n != "street"])
    landing.write_snapshots(rows, f"{scratch}/out")
    assert [n for n in os.listdir(f"{scratch}/out") if not n.startswith(".")] == ["b.csv"]
    with open(f"{scratch}/out/b.csv", encoding="utf-8", newline="") as fh:
        header, *lines = csv.reader(fh)
    assert header == S.LISTING_COLUMNS
    assert [r[header.index("street")] for r in lines] == [street for *_, street in sorted(given, key=lambda g: g[1:3])]


def test_ingest_listings_scopes_records(spark, odd, scratch):
    rows = landing.read_table(spark, odd, "listing_rows")
    rows.write.mode("overwrite").json(f"{scratch}/records")
    got = landing.ingest_listings(spark, f"{scratch}/records", "Велиград", "sale", ["1", "2"])
    want = rows.where(
        (F.col("location") == "Велиград") & (F.col("deal_type") == "sale")
        & F.substring_index(F.substring_index("source_file", "/", -1), "_", 1).isin(["1", "2"])
    )
    assert got.count() == want.count() > 0


def test_scan_table_selects_columns(spark, odd):
    df = landing.scan_table(spark, f"{odd}/processed_listings.parquet", ["url_id", "price"])
    assert df.columns == ["url_id", "price"]
    assert df.count() == spark.read.parquet(f"{odd}/processed_listings.parquet").count()
