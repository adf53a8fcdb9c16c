"""Reading and writing landed listing snapshots.

Landed rows arrive either as a Parquet table (``source_file``, ``line_no``
and the 18 fields) or as a folder of snapshot CSV files whose headers differ
in order, spelling and completeness. The CSV scan binds values by header
name, never by position: each file's first record names the values of its
other records.
"""

from __future__ import annotations

import csv
import functools
import io
import itertools
import operator
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kvartal import schemas as S
from kvartal.functions import listing as L
from kvartal.operators.cleaning import conform_schema
from kvartal.sources import tables as TB

# Lines of a text file that are read or written together.
LINES_AT_ONCE = 10_000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables named ``<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_landed_rows(spark: SparkSession, path: str) -> DataFrame:
    """Landed listing rows with ``_stored``, their position in storage (file, then row index)."""
    df = spark.read.parquet(path)
    return df.withColumn(
        "_stored", F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    )


def scan_snapshots(spark: SparkSession, root: str, max_fields: int = 64) -> DataFrame:
    """Read every snapshot CSV below ``root`` into one typed table aligned by column name.

    Columns: ``source_file`` (path relative to ``root``), ``line_no``
    (position of the data line in its file, from 1) and the 18 listing
    fields. Fields a header lacks are NULL; empty text is NULL; names are
    matched after trimming, spaces to '_' and lower-casing. Files whose
    header names no listing field add no rows, whatever else is in them. The job fails
    if two columns of a listing file have one name, or if a listing field could lie beyond the
    first ``max_fields`` names.

    A task reads whole files, one after the other, so no line is shuffled to meet its header, and
    a file may have at most 2 GiB.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv")
        .load(root)
        .select("path", "content")
    )
    prefix = _qualified_root(spark, root)
    schema = pa.schema([("source_file", pa.string()), ("line_no", pa.int32()), *[(c, pa.string()) for c in S.LISTING_COLUMNS]])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(2**31 - 1)
        # Files with one header share what was found out about it.
        places_of = functools.cache(functools.partial(_field_places, max_fields=max_fields))
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1), strict=True):
                file = path.as_py().removeprefix(prefix).lstrip("/")
                text = io.TextIOWrapper(pa.BufferReader(content.as_buffer()), "utf-8-sig", "replace", newline="")
                records = filter(None, csv.reader(text))
                try:
                    places = places_of(tuple(next(records, ())))
                except ValueError as fault:
                    raise ValueError(f"{fault}: {file}") from None
                first = 1
                while places and (lines := list(itertools.islice(records, LINES_AT_ONCE))):
                    columns = list(itertools.zip_longest(*lines))
                    empty = (None,) * len(lines)
                    found = [columns[p] if (p := places.get(c, len(columns))) < len(columns) else empty for c in S.LISTING_COLUMNS]
                    cells = [pa.array(column, pa.string()) for column in found]
                    numbers = pa.array(range(first, first + len(lines)), pa.int32())
                    yield pa.RecordBatch.from_arrays([pa.repeat(file, len(lines)), numbers, *cells], schema=schema)
                    first += len(lines)

    texts = ", ".join(f"{c} string" for c in S.LISTING_COLUMNS)
    rows = files.mapInArrow(read, f"source_file string, line_no int, {texts}")
    return rows.select("source_file", "line_no", *[_typed(F.nullif(F.col(name), F.lit("")), dtype).alias(name) for name, dtype in S.LISTING_FIELDS])


def _field_places(header: tuple[str, ...], max_fields: int) -> dict[str, int]:
    """Where a header has each listing field; empty if it names none."""
    names = [name.strip(" \t\n\v\f\r").replace(" ", "_").lower() for name in header[: max_fields + 1]]
    places = {name: names.index(name) for name in S.LISTING_COLUMNS if name in names}
    given = [name for name in names if name]
    if places and len(set(given)) < len(given):
        raise ValueError("header names collide after normalising")
    if places and len(header) > max_fields and header[max_fields] and len(places) < len(S.LISTING_COLUMNS):
        raise ValueError(f"more than {max_fields} fields")
    return places


def _typed(text, dtype: T.DataType):
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.DoubleType):
        return text.try_cast("double")
    as_double = text.try_cast("double")
    return F.coalesce(text.try_cast(dtype), as_double.try_cast(dtype))


def _qualified_root(spark: SparkSession, root: str) -> str:
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.makeQualified(path).toString().rstrip("/")


def csv_cell(text: Column) -> Column:
    """Text as a CSV value, in quotes where it needs them; NULL as nothing."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(text.rlike('[",\\r\\n]'), quoted).otherwise(text), F.lit(""))


def write_text_files(rows: DataFrame, out: str, name: str, order: list[str], header: Column, line: Column) -> None:
    """Write ``rows`` as UTF-8 files ``out/<name>``: a header, then a line for each row in ``order``.

    Every file is written whole by one task, under a name of its own until it is complete, so
    repeated attempts leave one whole file. Names may hold folders. ``out`` must be new.
    """
    spark = rows.sparkSession
    if TB.exists(spark, out):
        raise FileExistsError(out)
    fs, folder = TB._fs(spark, out)
    fs.mkdirs(folder)
    target = _qualified_root(spark, out)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pafs.FileSystem.from_uri(target)
        folders = {root}
        lines = ((n, t) for b in batches for n, t in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True))
        for file, group in itertools.groupby(lines, key=operator.itemgetter(0)):
            path = f"{root}/{file}"
            if (parent := path.rpartition("/")[0]) not in folders:
                store.create_dir(parent)
                folders.add(parent)
            attempt = f"{path}.{uuid.uuid4().hex}"
            with store.open_output_stream(attempt) as stream:
                while part := list(itertools.islice(group, LINES_AT_ONCE)):
                    stream.write("".join(f"{text}\n" for _, text in part).encode())
            if store.get_file_info(path).type == pafs.FileType.NotFound:
                store.move(attempt, path)
            else:  # an earlier attempt at this task got as far
                store.delete_file(attempt)
        yield from ()

    # The line is put together before the window and sorted once, with its row's order.
    texts = rows.select(name, *[c for c in order if c != name], header.alias("_header"), line.alias("_line"))
    first = F.row_number().over(Window.partitionBy(name).orderBy(*order)) == 1
    text = F.when(F.col("_first"), F.concat("_header", F.lit("\n"), "_line")).otherwise(F.col("_line"))
    lines = texts.withColumn("_first", first).sortWithinPartitions(name, *order).select(name, text.alias("line"))
    lines.mapInArrow(write, "file string").write.format("noop").mode("overwrite").save()


def write_snapshots(df: DataFrame, out: str) -> None:
    """Write listing rows as UTF-8 CSV files ``out/<file_name>`` with a header of the 18 fields.

    ``df`` needs a ``file_name`` column such as ``1_2025-05-11_12-38.csv``. Lines keep the order of
    ``source_file`` and ``line_no`` where ``df`` has them. ``out`` must be new.
    """
    options = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    order = [c for c in ("source_file", "line_no") if c in df.columns] or ["file_name"]
    header = F.lit(",".join(S.LISTING_COLUMNS))
    write_text_files(df, out, "file_name", order, header, F.to_csv(F.struct(*S.LISTING_COLUMNS), options))


def read_snapshots(spark: SparkSession, out: str) -> DataFrame:
    """Read back what ``write_snapshots`` wrote (``file_name`` plus the 18 typed fields)."""
    return scan_snapshots(spark, out).select(F.col("source_file").alias("file_name"), *S.LISTING_COLUMNS)


def write_segment_extracts(df: DataFrame, out: str) -> None:
    """Save each segment's rows below ``segment=<value>`` in a new folder."""
    df.write.mode("errorifexists").partitionBy("segment").parquet(out)


def read_segment_extracts(spark: SparkSession, out: str, segments: list[str], schema: T.StructType) -> DataFrame:
    """Read back the extracts of the given segments only (partition pruning).

    ``schema`` is that of the written rows, so the segment stays text
    rather than being inferred as a number from the folder names.
    """
    return spark.read.schema(schema).parquet(out).where(F.col("segment").isin(segments))


def read_training_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a version of the training table."""
    return spark.read.parquet(path)


def conform_landed(df: DataFrame, keep: tuple[str, ...] = ("source_file", "line_no")) -> DataFrame:
    """The bookkeeping columns asked for, then the 18 fields typed, NaN as NULL."""
    return conform_schema(df, S.LISTING_FIELDS, keep=[k for k in keep if k in df.columns])


def in_scope(city: str, deal_type: str, segments: list[str]) -> Column:
    """Whether a landed row belongs to a city, a deal type and the searched room counts (exact text; NULL never matches)."""
    return (F.col("location") == F.lit(city)) & (F.col("deal_type") == F.lit(deal_type)) & L.segment("source_file").isin(segments)


def ingest_listings(
    spark: SparkSession, path: str, city: str, deal_type: str, segments: list[str], fmt: str = "json"
) -> DataFrame:
    """Collector records (JSON lines or Parquet) scoped to a city, deal type and searched room counts.

    Records carry ``source_file``, ``line_no`` and the 18 fields; they are read
    with the fixed schema, so a drifting record cannot change types, and fields
    that a record lacks are NULL. Adds the ``segment``.
    """
    records = spark.read.schema(S.LANDED_ROWS_SCHEMA).format(fmt).load(path)
    return records.where(in_scope(city, deal_type, segments)).select(
        "source_file", "line_no", L.segment("source_file").alias("segment"), *S.LISTING_COLUMNS
    )


def scan_table(spark: SparkSession, source: str | dict, columns: list[str]) -> DataFrame:
    """Selected columns of a table given as a path (Parquet), a catalog table name or JDBC options.

    JDBC options are passed to ``spark.read.format('jdbc')``; with
    ``partitionColumn``, ``lowerBound``, ``upperBound`` and ``numPartitions``
    the read is split across tasks.
    """
    if isinstance(source, dict):
        df = spark.read.format("jdbc").options(**source).load()
    elif "/" in source or ":" in source:
        df = spark.read.parquet(source)
    else:
        df = spark.table(source)
    return df.select(*columns)
