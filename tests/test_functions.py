import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from kvartal.functions import listing as L
from kvartal.functions import requests as R
from kvartal.functions.price_text import price_text, round_to_kopecks
from kvartal.operators import cleaning as C
from kvartal.sources import registry as RG


@pytest.mark.parametrize(
    "url, expected",
    [
        ("https://x.example/flat/315/", 315),
        ("https://x.example/flat/315", 315),
        ("https://x.example/12/007/", 7),
        ("https://x.example/flat/315/?a=1", 0),
        ("https://x.example/flat-315", 0),
        ("https://x.example/flat/315//", 0),
        ("https://x.example/flat/315/\n", 0),
        ("https://x.example/flat/99999999999999999999", 0),
        (None, 0),
    ],
)
def test_listing_id(spark, url, expected):
    df = spark.createDataFrame([(url,)], "url string")
    assert df.select(L.listing_id("url")).first()[0] == expected


def test_segment_and_minute(spark):
    df = spark.createDataFrame(
        [("landing/a/2_2025-05-11_13-27.csv",), ("notes.csv",), ("x/1_combined_sorted.csv",), ("3_2025-13-01_10-00.csv",)],
        "path string",
    )
    got = df.select(L.segment("path"), L.snapshot_ts("path")).collect()
    assert [tuple(r) for r in got] == [
        ("2", dt.datetime(2025, 5, 11, 13, 27)),
        ("notes.csv", None),
        ("1", None),
        ("3", None),
    ]


@pytest.mark.parametrize(
    "price, text",
    [
        (12345678.9, "12 млн 345 тыс 678.9 руб"),
        (5000000.0, "5 млн"),
        (5000500.0, "5 млн 500.0 руб"),
        (1000.0, "1 тыс"),
        (999.99, "999.99 руб"),
        (0.05, "0.05 руб"),
        (0.0, "0.0 руб"),
        (-1500.5, "998 тыс 499.5 руб"),
        (-1000000.0, ""),
    ],
)
def test_price_text(spark, price, text):
    df = spark.createDataFrame([(price,)], "p double")
    assert df.select(price_text(round_to_kopecks("p"))).first()[0] == text


def test_rounding_is_half_even(spark):
    df = spark.createDataFrame([(0.125,), (0.135,), (2.5,)], "p double")
    # 0.125 * 100 = 12.5 rounds to 12; 0.135 * 100 is 13.5000...01 in binary and rounds up.
    assert [r[0] for r in df.select(round_to_kopecks("p")).collect()] == [0.12, 0.14, 2.5]


@pytest.mark.parametrize(
    "body, reason",
    [
        ('{"area":"54.5","rooms":"2","total_floors":"9","floor":"9"}', None),
        ('{"area":"0","rooms":"2","total_floors":"9","floor":"-1"}', None),
        ('{"area":"54.5","rooms":"2","total_floors":"9","floor":"10"}', "floor_above_building"),
        ('{"area":"-5","rooms":"2","total_floors":"9","floor":"3"}', "negative_area"),
        ('{"area":"-5","rooms":"2","total_floors":"9","floor":"10"}', "floor_above_building"),
        ('{"area":"nan","rooms":"2","total_floors":"9","floor":"3"}', "malformed"),
        ('{"area":"","rooms":"2","total_floors":"9","floor":"3"}', "malformed"),
        ('{"area":"inf","rooms":"2","total_floors":"9","floor":"3"}', "malformed"),
        ('{"area":"54,5","rooms":"2","total_floors":"9","floor":"3"}', "malformed"),
        ('{"area":" 54.5 ","rooms":2,"total_floors":9,"floor":3,"comment":"x"}', None),
        ('{"area":"54.5","rooms":"2","total_floors":"9","floor":null}', "malformed"),
        ('{"area":"54.5","rooms":"2","total_floors":"9"}', "malformed"),
        ("area=54.5&rooms=2&total_floors=9&floor=3", "malformed"),
        ("[1, 2]", "malformed"),
    ],
)
def test_request_validation(spark, body, reason):
    df = spark.createDataFrame([(body,)], "body string")
    staged = R.with_request_features(df).select(R.rejection_reason(F.struct("total_meters", "rooms_count", "floors_count", "floor")))
    single = df.select(R.rejection_reason(R.parse_request("body")))
    assert staged.first()[0] == reason
    assert single.first()[0] == reason


def test_normalize_column_names(spark):
    df = spark.createDataFrame([(1, 2)], "` floors count ` int, URL int")
    assert C.normalize_column_names(df, "capitalized").columns == ["Floors_count", "Url"]
    assert C.normalize_column_names(df, "lower").columns == ["floors_count", "url"]
    clash = spark.createDataFrame([(1, 2)], "`a b` int, a_b int")
    with pytest.raises(ValueError):
        C.normalize_column_names(clash)


def test_filters(spark):
    df = spark.createDataFrame(
        [(90.0, 55_000_000, 2), (90.01, 55_000_001, -1), (None, None, None), (float("nan"), 1, 2)],
        "total_meters double, price long, rooms_count int",
    )
    assert C.filter_max_area(df).count() == 1
    assert C.filter_max_price(df).count() == 2
    assert C.filter_known_rooms(df).count() == 2
    assert C.filter_known_rooms(df, keep_null=True).count() == 3


def test_registry_latest(spark):
    reg = spark.createDataFrame(
        [("best_model_2025-05-19_20-08", "u1"), ("best_model_2025-05-26_21-09", "u2"), ("tmp", "u3"),
         ("model_20250526_210800", "u4"), ("best_model_2025-13-01_00-00", "u5"), ("Best_Model_2026-01-01_00-00", "u6")],
        "name string, uri string",
    )
    assert RG.latest_version(reg).first()["name"] == "best_model_2025-05-26_21-09"
    flags = {r["name"]: (r["style"], r["is_latest"]) for r in RG.flag_latest(reg).collect()}
    assert flags["tmp"] == (None, False)
    assert flags["model_20250526_210800"] == ("second", False)
    assert flags["best_model_2025-13-01_00-00"] == (None, False)
    assert flags["Best_Model_2026-01-01_00-00"] == (None, False)
    with pytest.raises(LookupError):
        RG.latest_version(reg.where("name = 'tmp'"))


def _amount(text: str) -> float:
    """The amount that a price text names."""
    scale = {"млн": 10**6, "тыс": 1000, "руб": 1}
    parts = text.split(" ")
    return sum(float(n) * scale[unit] for n, unit in zip(parts[::2], parts[1::2], strict=True))


def test_price_text_reads_back_as_the_rounded_amount(spark):
    rnd = random.Random(11)
    amounts = [round(rnd.uniform(-3e7, 6e7), rnd.choice([2, 9])) for _ in range(4000)]
    amounts += [0.0, 0.004, 0.005, 0.015, 999.995, 1000.0, 999999.995, -0.004, 5_000_500.0, 1e17, 123456789012345680000.0, 1e300]
    df = spark.createDataFrame([(a,) for a in amounts], "a double").select(round_to_kopecks("a").alias("r"))
    for rounded, text in df.select("r", price_text("r")).collect():
        if rounded >= 0:
            assert _amount(text) == pytest.approx(rounded, rel=1e-12, abs=1e-6)
        else:  # a negative amount wraps at a million
            assert (_amount(text) - rounded) / 1e6 == pytest.approx(round((_amount(text) - rounded) / 1e6), abs=1e-8)


def test_price_text_examples(spark):
    cases = {-1500.5: "998 тыс 499.5 руб", 0.0: "0.0 руб", 5_000_500.0: "5 млн 500.0 руб", 12_345_678.9: "12 млн 345 тыс 678.9 руб"}
    df = spark.createDataFrame([(a,) for a in cases], "a double")
    assert {r[0]: r[1] for r in df.select("a", price_text("a")).collect()} == cases


def test_only_one_json_object_is_a_request(spark):
    good = '{"area": "50", "rooms": "2", "total_floors": "9", "floor": "3"}'
    bodies = [good, good.replace('"', "'"), good + " xyz", good + good, f"{good},{good}", f"[{good}]", "area=50", ""]
    bodies += [good + "]", good + "] garbage", good + "],[1", good + "}", good + "} x", good + ',"w": 1', good + '}{"a": 1']
    df = spark.createDataFrame(list(enumerate(bodies)), "i int, body string")
    parsed = R.with_request_features(df).orderBy("i").collect()
    assert [r.total_meters for r in parsed] == [50.0, *[None] * 14]
