"""Keyed listing tables that remember which files they hold.

A folder holds both tables as they were created, and below ``changes`` what each
load brought: one row for each file and listing, with the place of the file in the
order of loading. Reading merges the created table with these changes by the rules of
``kvartal.operators.merge``. A load writes as much as its files hold, however large the
tables are.

Because changes keep their place, files may come in any order. One that lands or is
registered late is merged where it belongs, and the tables are those that loading all
files in order would have given. A file is applied again only if it has more lines than
before; its new changes then replace the old ones.

The processed table is kept the same way. A refresh writes the states that a listing had
at the end of each step (a day, or a file) and with which it passed the training filters;
the last one counts. Both tables can thus be read as they were after any step.

``compact`` stores whole tables now and then, so that readers merge fewer changes. Should
a file come that belongs before such a stored table, readers go back to an earlier one.

``commits`` names what belongs to the tables, one entry for each load, refresh or stored
table. What a stopped job left behind has no entry and is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from kvartal import schemas as S
from kvartal.functions import listing as L
from kvartal.operators import merge as M
from kvartal.sources import tables as TB

LISTED = ", ".join(f"{n} {t.simpleString()}" for n, t in S.LISTING_FIELDS)
CHANGES = f"source_file string, {S.KEY} bigint, _order string, _step string, _load_date timestamp_ntz, lines bigint, _batch int, {LISTED}"
FILES = "source_file string, lines bigint, _batch int"
STATE = "struct<rooms_count:int,floor:int,floors_count:int,total_meters:double,price:bigint>"
REFRESHED = f"{S.KEY} bigint, _step string, _batch int, _state {STATE}"
COMMIT = "seq int, kind string, label string, path string, first_order string, last_order string, first_step string, repeated boolean, base int"
#: What a processed row takes from the first row of its listing.
FIXED_STATE = [c for c in M.STATE_COLUMNS if c not in S.UPDATED_ON_CONFLICT]
#: Loads that readers merge before whole tables are stored again.
COMPACT_AFTER = 60


class Tables(NamedTuple):
    """A folder with its commits, oldest first."""

    spark: SparkSession
    root: str
    commits: list[Row]

    def of(self, kind: str, after: int = -1) -> list[Row]:
        return [c for c in self.commits if c.kind == kind and c.seq > after]

    @property
    def base(self) -> int:
        """Number of the newest stored tables that no later load belongs before; 0 for the created ones."""
        for stored in reversed(self.of("stored")):
            before = max((c.last_order for c in self.of("load") if c.seq < stored.seq), default="")
            if all(c.first_order > before for c in self.of("load", stored.seq)):
                return stored.seq
        return 0


def open_tables(spark: SparkSession, root: str) -> Tables:
    """The tables below ``root`` with all their commits."""
    paths = [f"{root}/commits/{v}" for v in TB.committed_versions(spark, f"{root}/commits")]
    rows = spark.read.schema(COMMIT).parquet(*paths).collect() if paths else []
    return Tables(spark, root, sorted(rows, key=lambda c: c.seq))


def create(spark: SparkSession, root: str, raw: DataFrame, processed: DataFrame | None = None) -> None:
    """Create the tables that don't exist yet, with the given rows."""
    TB.create_if_absent(spark, f"{root}/raw", S.RAW_TABLE_SCHEMA, raw)
    if processed is not None:
        TB.create_if_absent(spark, f"{root}/processed", S.PROCESSED_TABLE_SCHEMA, processed)


def _commit(tables: Tables, kind: str, path: str, label: str = "", stats: Row | None = None, repeated: bool = False, base: int = 0, first_step: str | None = None) -> Tables:
    seq = tables.commits[-1].seq + 1 if tables.commits else 1
    first, last, step = (stats.first_order, stats.last_order, stats.first_step) if stats else (None, None, first_step)
    row = (seq, kind, label, path, first, last, step, repeated, base)
    TB.commit(tables.spark.createDataFrame([row], COMMIT).coalesce(1), f"{tables.root}/commits", TB.version_name(seq, kind))
    return tables._replace(commits=[*tables.commits, Row(*COMMIT_FIELDS)(*row)])


COMMIT_FIELDS = [c.split()[0] for c in COMMIT.split(", ")]


def applied_files(tables: Tables) -> DataFrame:
    """(source_file, lines, _batch): the files that the tables hold, with the lines known of each."""
    paths = [f"{c.path}/files/part={c.label}" for c in tables.of("load")]
    files = tables.spark.read.schema(FILES).parquet(*paths) if paths else tables.spark.createDataFrame([], FILES)
    return files.groupBy("source_file").agg(F.max_by("lines", "_batch").alias("lines"), F.max("_batch").alias("_batch"))


def load_files(
    tables: Tables, rows: DataFrame, order: Column, step: Column, load_date: Column, part: Column | None = None, then: Callable[[Tables], Tables] | None = None
) -> Tables:
    """Apply the files among ``rows`` that the tables don't hold yet, or of which more lines have come.

    ``rows``: conformed listing rows with their key, ``source_file`` and ``line_no``. ``order`` (text) places a file
    among all others, ``step`` (text) names the load step it belongs to, ``load_date`` is given to new listings;
    all three depend on the file only. Files of one ``part`` (text) are committed together, parts in order,
    and ``then`` is applied to the tables after each part.

    The lines of a file meet in one task, so all rows are shuffled once, however many parts there are.
    """
    spark, known = tables.spark, applied_files(tables)
    if tables.of("load"):
        counted = rows.groupBy("source_file").agg(F.countDistinct("line_no").alias("_n"))
        pending = counted.join(known, "source_file", "left").where(F.col("lines").isNull() | (F.col("_n") > F.col("lines")))
        rows = rows.join(pending.select("source_file"), "source_file", "left_semi")
    path = f"{tables.root}/changes/{uuid.uuid4().hex}"
    batch = tables.commits[-1].seq + 1 if tables.commits else 1
    placed = rows.withColumns({"_order": order, "_step": step, "_load_date": load_date.cast("timestamp_ntz"), "part": part if part is not None else F.lit("all")})
    changes = placed.repartition("source_file").groupBy("source_file", S.KEY, "_order", "_step", "_load_date", "part").agg(
        F.min_by(F.struct(*M.FIXED_COLUMNS), "line_no").alias("_first"),
        F.max_by(F.struct(*S.UPDATED_ON_CONFLICT), "line_no").alias("_last"),
        F.size(F.collect_set("line_no")).cast("bigint").alias("lines"),
    )
    fields = [F.col(f"{'_last' if c in S.UPDATED_ON_CONFLICT else '_first'}.{c}").alias(c) for c in S.LISTING_COLUMNS]
    changes = changes.select("source_file", S.KEY, "_order", "_step", "_load_date", "lines", F.lit(batch).alias("_batch"), *fields, "part")
    changes.write.partitionBy("part").parquet(f"{path}/rows")
    stored = spark.read.schema(f"{CHANGES}, part string").parquet(f"{path}/rows")
    files = stored.groupBy("part", "source_file", "_order", "_step", "_batch").agg(F.sum("lines").alias("lines"))
    files.write.partitionBy("part").parquet(f"{path}/files")
    files = spark.read.schema(f"{FILES}, _order string, _step string, part string").parquet(f"{path}/files")
    again = files.join(known.select("source_file", F.lit(True).alias("_known")), "source_file", "left")
    stats = again.groupBy("part").agg(
        F.min("_order").alias("first_order"), F.max("_order").alias("last_order"), F.min("_step").alias("first_step"), F.count("_known").alias("known")
    )
    for s in sorted(stats.collect(), key=lambda s: s["part"]):
        tables = _commit(tables, "load", path, s["part"], s, s.known > 0)
        tables = then(tables) if then else tables
    return tables


def _changes(tables: Tables, through: str | None = None) -> DataFrame:
    """All changes since the stored tables that readers start from, up to the step ``through``."""
    loads = tables.of("load", tables.base)
    if not loads:
        return tables.spark.createDataFrame([], CHANGES)
    changes = tables.spark.read.schema(CHANGES).parquet(*[f"{c.path}/rows/part={c.label}" for c in loads])
    if any(c.repeated for c in loads):
        changes = changes.join(applied_files(tables).select("source_file", "_batch"), ["source_file", "_batch"], "left_semi")
    return changes if through is None else changes.where(F.col("_step") <= through)


def _stored(tables: Tables, name: str, base: int) -> DataFrame:
    version = next((c.label for c in tables.of("stored") if c.seq == base), TB.version_name(0, "created"))
    return tables.spark.read.parquet(f"{tables.root}/{name}/{version}")


def read_raw(tables: Tables, through: str | None = None) -> DataFrame:
    """The raw table, now or as it was after the step ``through``."""
    stored = _stored(tables, "raw", tables.base)
    return M.upsert_raw(stored, _changes(tables, through)) if tables.of("load", tables.base) else M.conform_raw(stored)


def _refreshes(tables: Tables) -> tuple[int, list[Row]]:
    """The stored table that the newest refresh builds on, and the refreshes since then that belong together."""
    found, base = [], 0
    for c in reversed([c for c in tables.commits if c.kind != "load"]):
        if c.kind == "stored":
            return (found[-1].base if found else c.seq), found[::-1]
        if found and (c.base, c.first_step) != (found[-1].base, found[-1].first_step):
            break
        found.append(c)
        base = c.base
    return base, found[::-1]


def read_processed(tables: Tables, through: str | None = None) -> DataFrame:
    """The processed table as of the newest refresh, or as it was after the step ``through``."""
    base, refreshes = _refreshes(tables)
    stored = _stored(tables, "processed", base).select(S.KEY, *M.STATE_COLUMNS)
    if not refreshes:
        return stored
    states = tables.spark.read.schema(REFRESHED).parquet(*[c.path for c in refreshes])
    if through is not None:
        states = states.where(F.col("_step") <= through)
    newest = states.groupBy(S.KEY).agg(F.max_by("_state", F.struct("_batch", "_step")).alias("_state"))
    both = stored.withColumn("_old", F.struct(*M.STATE_COLUMNS)).select(S.KEY, "_old").join(newest, S.KEY, "full")
    return both.select(S.KEY, F.coalesce("_state", "_old").alias("_s")).where("_s is not null").select(S.KEY, "_s.*")


def refresh(tables: Tables) -> Tables:
    """Bring the processed table up to date with all loads.

    After every step, each raw row that passes the training filters overwrites its
    processed row. Only listings that new loads touched are worked out again, except for the
    first refresh, or when a file came that belongs before all others.
    """
    base, loads, earlier = tables.base, tables.of("load", tables.base), _refreshes(tables)[1]
    if not loads or (earlier and earlier[-1].seq > loads[-1].seq):
        return tables
    first_step = min(c.first_step for c in loads) if base == 0 else ""
    changes = _changes(tables).select(S.KEY, "_step", "_order", *M.STATE_COLUMNS)
    raw = M.conform_raw(_stored(tables, "raw", base)).select(S.KEY, *M.STATE_COLUMNS)
    goes_on = bool(earlier) and (earlier[-1].base, earlier[-1].first_step) == (base, first_step)
    if goes_on:
        fresh = [f"{c.path}/rows/part={c.label}" for c in loads if c.seq > earlier[-1].seq]
        touched = tables.spark.read.schema(CHANGES).parquet(*fresh).select(S.KEY).distinct()
        changes, raw = (df.join(touched, S.KEY, "left_semi") for df in (changes, raw))
    changes = changes.repartition(S.KEY)
    first = changes.groupBy(S.KEY).agg(F.min_by(F.struct(*FIXED_STATE), "_order").alias("_first"), F.min("_step").alias("_first_step"))
    known = raw.select(S.KEY, F.struct(*FIXED_STATE).alias("_known"))
    fixed = first.join(known, S.KEY, "left").select(S.KEY, F.coalesce("_known", "_first").alias("_fixed"))
    at_end = changes.groupBy(S.KEY, "_step").agg(F.max_by(F.struct("total_meters", "price"), "_order").alias("_u"))
    states = at_end.join(fixed, S.KEY).select(S.KEY, "_step", "_fixed.*", "_u.*")
    if base == 0:
        # The first step refreshed all rows that it didn't touch itself. Most of them were up to date.
        before = raw.join(first.select(S.KEY, "_first_step"), S.KEY, "left").where(F.coalesce(F.col("_first_step") > first_step, F.lit(True)))
        old = _stored(tables, "processed", base).select(F.col(S.KEY).alias("_key"), F.struct(*M.STATE_COLUMNS).alias("_old"))
        same = (F.col(S.KEY) == F.col("_key")) & F.struct(*M.STATE_COLUMNS).eqNullSafe(F.col("_old"))
        states = states.unionByName(before.select(S.KEY, F.lit(first_step).alias("_step"), *M.STATE_COLUMNS).join(old, same, "left_anti"))
    rows = states.where(L.passes_training_filters()).select(S.KEY, "_step", F.struct(*M.STATE_COLUMNS).alias("_state"))
    if goes_on:  # a listing none of whose states passes any more gets its stored row back
        rows = rows.unionByName(touched.select(S.KEY, F.lit("").alias("_step"), F.lit(None).cast(STATE).alias("_state")))
    batch = tables.commits[-1].seq + 1
    path = f"{tables.root}/refreshed/{uuid.uuid4().hex}"
    rows.select(S.KEY, "_step", F.lit(batch).alias("_batch"), "_state").write.parquet(path)
    return _commit(tables, "refresh", path, base=base, first_step=first_step)


def compact(tables: Tables, after: int = COMPACT_AFTER) -> Tables:
    """Store both tables whole once readers would merge more than ``after`` loads."""
    if len(tables.of("load", tables.base)) <= after:
        return tables
    has_processed = TB.latest_path(tables.spark, f"{tables.root}/processed") is not None
    tables = refresh(tables) if has_processed else tables
    name = TB.version_name(tables.commits[-1].seq + 1, uuid.uuid4().hex[:8])
    read_raw(tables).write.parquet(f"{tables.root}/raw/{name}")
    if has_processed:
        read_processed(tables).write.parquet(f"{tables.root}/processed/{name}")
    return _commit(tables, "stored", "", name)
