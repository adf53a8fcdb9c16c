"""Connected components of a graph that only Spark holds."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ROUNDS = 60


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """(node, component): the smallest node that each node of ``edges`` (columns a and b, bigint) reaches.

    Alternates two steps until nothing changes: each node sends its larger
    neighbours, then its smaller ones, to the smallest node it knows. Both keep
    the components and the number of edges never grows, so groups with millions of
    members stay cheap. Each round is written below ``folder``.
    """
    spark = edges.sparkSession
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges.write.parquet(f"{folder}/0")
    edges = spark.read.parquet(f"{folder}/0")
    before = _state(edges)
    for n in range(1, MAX_ROUNDS):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b")).distinct()
        small.write.parquet(f"{folder}/{n}")
        edges = spark.read.parquet(f"{folder}/{n}")
        after = _state(edges)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def spanning_labels(linked: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row (ids ``a``) and column (ids ``b``) reaches within the matrix."""
    a, b = a.copy(), b.copy()
    rows, columns = np.flatnonzero(linked.any(1)), np.flatnonzero(linked.any(0))
    some = linked[np.ix_(rows, columns)]
    most = np.iinfo(np.int64).max
    while len(rows):
        low_a = np.minimum(a[rows], np.where(some, b[columns], most).min(1))
        low_b = np.minimum(b[columns], np.where(some, low_a[:, None], most).min(0))
        if (low_a == a[rows]).all() and (low_b == b[columns]).all():
            break
        a[rows], b[columns] = low_a, low_b
    return a, b


def block_of(key: str, blocks: str) -> F.Column:
    """The block, of as many as the column ``blocks`` says, in which a row's key lies."""
    return F.pmod(F.xxhash64(key), F.col(blocks))


def every_block(blocks: str) -> F.Column:
    """A row for each block."""
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(blocks) - 1))
