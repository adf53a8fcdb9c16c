"""Mixes sources of documents by weight, spread evenly over the whole mix.

The golden-ratio sequence gives each slot of the mix a point between 0 and 1; the
slot belongs to the source whose share of the mix holds that point. Any stretch of
slots then keeps close to the shares. A source's documents are put in random order,
repeated where it gives more words than it has, and cut into equal blocks, one for
each of its slots. Joining slots and blocks gives the mix.

What comes before a document or a slot is added up for narrow ranges first and then
within each range, so that a source of any size is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kvartal import session as sess

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 1024
RANGES = 1 << 12  # of a source's random order
SLOT_RANGE = 1 << 16
CELLS = 1 << 12  # of the line from 0 to 1, to find a point's source by an equal join
STEP = (5**0.5 - 1) / 2  # the golden ratio without its whole part

SPACE = " \t\n\x0b\x0c\r"


def word_count(text: Column) -> Column:
    """Words between ASCII white space: each is cut down to one character before they are counted."""
    return F.length(F.translate(F.regexp_replace(text, r"[^\x20\x09-\x0D]+", "x"), SPACE, "")).cast("bigint")


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most_repeats: float = MOST_REPEATS) -> DataFrame:
    """Adds ``number`` and ``target`` to the sources' (source, source_size).

    Sources take ``weights`` in turn, in order of their names, null last. They divide ``share`` of all
    words by weight, but none gives more than ``most_repeats`` times its words; what that leaves over goes to
    the others by weight. One row for each source passes a single task.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    limit = F.col("source_size") * float(most_repeats)
    weighted = sources.withColumn("number", F.row_number().over(by_name))
    weighted = weighted.withColumn("_w", F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.col("number") - 1) % len(weights)))
    # Sources reach their limit in order of limit / weight; each gets its part of what the ones before it leave.
    order = Window.orderBy(limit / F.col("_w"), "number")
    before = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    whole = Window.partitionBy(F.lit(0))
    level = (F.sum("source_size").over(whole) * share - before) / F.sum("_w").over(order.rowsBetween(0, Window.unboundedFollowing))
    levelled = weighted.withColumn("_level", level).withColumn("_limit", limit)
    common = F.min(F.when(F.col("_level") * F.col("_w") < F.col("_limit"), F.struct(F.col("_limit") / F.col("_w"), "number", "_level"))).over(whole)["_level"]
    return levelled.select("source", "number", "source_size", F.least("_limit", common * F.col("_w")).alias("target"))


def _add_before(rows: DataFrame, part: str, order: list[str], value: str, name: str) -> DataFrame:
    """Adds the sum of ``value`` over the rows of the same source (``number``) that come before a row, by ``part`` and then ``order``."""
    totals = rows.groupBy("number", part).agg(F.sum(value).alias("_total"))
    starts = totals.select("number", part, (F.sum("_total").over(Window.partitionBy("number").orderBy(part)) - F.col("_total")).alias("_start"))
    inside = Window.partitionBy("number", part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    joined = rows.withColumn("_inside", F.sum(value).over(inside) - F.col(value)).join(starts, ["number", part])
    return joined.withColumn(name, F.col("_start") + F.col("_inside")).drop("_start", "_inside")


def schedule(targets: DataFrame, slots: int) -> DataFrame:
    """(position, number, rank): the source of each slot, and how many slots that source has before it.

    A source with a target that no point falls on gets one slot after the others.
    """
    wanted = targets.where("target > 0").select("number", "target")
    whole, order = Window.partitionBy(F.lit(0)), Window.orderBy("number")
    shares = wanted.select("number", (F.sum("target").over(order) / F.sum("target").over(whole)).alias("to"))
    shares = shares.withColumn("from", F.lag("to", 1, 0.0).over(order))
    shares = shares.withColumn("cell", F.explode(F.sequence(F.floor(F.col("from") * CELLS), F.floor(F.col("to") * CELLS))))
    points = targets.sparkSession.range(slots).select(F.col("id").alias("position"), (F.col("id") * STEP % 1.0).alias("point"))
    points = points.withColumn("cell", F.floor(F.col("point") * CELLS))
    hit = points.join(shares, "cell").where("point >= `from` and point < `to`").select("position", "number")
    missed = wanted.join(hit.select("number").distinct(), "number", "left_anti")
    late = missed.select((F.row_number().over(order) - 1 + slots).cast("bigint").alias("position"), "number")
    ranges = hit.unionByName(late).select("position", "number", F.expr(f"position div {SLOT_RANGE}").alias("_range"), F.lit(1).cast("bigint").alias("_one"))
    return _add_before(ranges, "_range", ["position"], "_one", "rank").select("position", "number", "rank")


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most_repeats: float = MOST_REPEATS,
    block_words: int = BLOCK_WORDS, seed: int = 0, key: str = "doc_id", text: str = "text", source: str = "source",
) -> tuple[DataFrame, DataFrame]:
    """The documents with their sources' targets, and the mix.

    Documents: row (a number of their own), the key, source, size in words, source_size and
    target. Mix: position, row, start and words: the part of a document to read at a position.
    Parts at one position belong to one source. No document is read more than ``most_repeats`` times.

    A null text has no words and a null source is one of its own. Documents without
    words are never part of the mix; without any words, targets are 0. Repeated rows count
    each. Other columns are ignored. The same documents and seed give the same mix.
    """
    spark, folder = docs.sparkSession, sess.run_folder(docs.sparkSession, "mix_sources")
    size = F.coalesce(word_count(docs[text].cast("string")), F.lit(0))
    measured = docs.select(docs[key].alias(key), docs[source].cast("string").alias("source"), size.alias("size"))
    measured.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/sizes")
    sizes = spark.read.parquet(f"{folder}/sizes")
    source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most_repeats).write.parquet(f"{folder}/targets")
    targets = spark.read.parquet(f"{folder}/targets")
    (total,) = targets.agg(F.sum("target")).first()
    slots = schedule(targets, max(1, round((total or 0) / block_words)))
    slots.write.parquet(f"{folder}/slots")
    slots = spark.read.parquet(f"{folder}/slots")

    rows = sizes.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    places = rows.where("size > 0").withColumn("_random", F.xxhash64(F.lit(seed), F.col(key))).withColumn("_range", F.pmod("_random", F.lit(RANGES)))
    places = _add_before(places, "_range", ["_random", key, "size", "row"], "size", "before")
    widths = targets.select("number", F.round("target").cast("bigint").alias("_words")).where("_words > 0")
    widths = widths.join(slots.groupBy("number").agg(F.count("*").alias("_slots")), "number").withColumn("_width", F.expr("(_words + _slots - 1) div _slots"))
    times = F.sequence(F.lit(0).cast("bigint"), F.expr("(_words - 1) div source_size"))
    parts = places.join(widths, "number").withColumn("_time", F.explode(times)).withColumn("_from", F.col("_time") * F.col("source_size") + F.col("before"))
    parts = parts.withColumn("_to", F.least(F.col("_from") + F.col("size"), "_words")).where("_from < _to")
    parts = parts.withColumn("rank", F.explode(F.sequence(F.expr("_from div _width"), F.expr("(_to - 1) div _width"))))
    first, end = F.greatest("_from", F.col("rank") * F.col("_width")), F.least("_to", (F.col("rank") + 1) * F.col("_width"))
    mix = slots.join(parts, ["number", "rank"]).select("position", "row", (first - F.col("_from")).alias("start"), (end - first).alias("words"))
    return rows.select("row", key, "source", "size", "source_size", "target"), mix


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each of the ``documents`` the mix takes."""
    sess.configure(spark)
    docs, mix = mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    taken = mix.groupBy("row").agg(F.sum("words").alias("taken"))
    return docs.join(taken, "row", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
