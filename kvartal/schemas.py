"""Schemas, column lists and default thresholds of the listing data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 listing fields a snapshot must carry, in the order the raw table
# stores them, with their Spark types.
LISTING_FIELDS: list[tuple[str, T.DataType]] = [
    ("author", T.StringType()),
    ("author_type", T.StringType()),
    ("url", T.StringType()),
    ("location", T.StringType()),
    ("deal_type", T.StringType()),
    ("accommodation_type", T.StringType()),
    ("floor", T.IntegerType()),
    ("floors_count", T.IntegerType()),
    ("rooms_count", T.IntegerType()),
    ("total_meters", T.DoubleType()),
    ("price_per_month", T.DoubleType()),
    ("commissions", T.DoubleType()),
    ("price", T.LongType()),
    ("district", T.StringType()),
    ("street", T.StringType()),
    ("house_number", T.StringType()),
    ("underground", T.StringType()),
    ("residential_complex", T.StringType()),
]
LISTING_COLUMNS: list[str] = [name for name, _ in LISTING_FIELDS]
DOUBLE_COLUMNS: list[str] = [n for n, t in LISTING_FIELDS if isinstance(t, T.DoubleType)]

# Fields a repeated key overwrites in the raw table; all others keep the
# value of the key's first load.
UPDATED_ON_CONFLICT: list[str] = ["author", "price", "total_meters"]

# The price model's inputs, in the model's column order, and its label.
FEATURES: list[str] = ["rooms_count", "floor", "floors_count", "total_meters"]
LABEL = "price"
TRAINING_COLUMNS: list[str] = FEATURES + [LABEL]

KEY = "url_id"

# Cleaning thresholds used by the training-set build and table refresh.
MAX_AREA = 90.0
MAX_PRICE = 55_000_000
ROOMS_SENTINEL = -1
SEGMENT_CAP = 1500
TRAINING_SEGMENTS: list[str] = ["1", "2", "3", "4"]
DAILY_SEGMENTS: list[str] = ["1", "2", "3"]

# Seeded split defaults.
TEST_SIZE = 0.2
SEED = 42

LANDED_ROWS_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.IntegerType())]
    + [T.StructField(n, t) for n, t in LISTING_FIELDS]
)

RAW_TABLE_SCHEMA = T.StructType(
    [T.StructField(KEY, T.LongType(), False), T.StructField("load_date", T.TimestampNTZType())]
    + [T.StructField(n, t) for n, t in LISTING_FIELDS]
)

PROCESSED_TABLE_SCHEMA = T.StructType(
    [T.StructField(KEY, T.LongType(), False)]
    + [T.StructField(n, dict(LISTING_FIELDS)[n]) for n in TRAINING_COLUMNS]
)

# A price request as the service receives it; every field may come as a
# JSON string or number, so they are read as text first.
REQUEST_BODY_SCHEMA = "area string, rooms string, total_floors string, floor string"
