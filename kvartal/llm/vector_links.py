"""Near-duplicate embeddings by product quantisation.

Vectors lie in inverted lists around coarse centroids, as codes: for each
subspace, the codeword nearest to what is left of the vector after its
centroid. A query looks into every list that can hold a linked vector. There,
its distance to each coded vector is a sum of table entries, one for each
subspace. With the known coding error, it rules out vectors without missing
one. The rest are compared by exact cosine in double precision.

Equal vectors are searched once, and so is each pair. Lists lie together on
shelves, so that a query travels once for many lists. Shelves that hold many
vectors, or that many queries look into, are cut into blocks, so a task only
ever holds two blocks. Blocks grow with the number of vectors as long as two fit
a task, so each vector travels to a few tasks however many there are. A block
pair returns counts and spanning labels, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvartal.llm.components import block_of, connected_components, every_block, spanning_labels
from kvartal.session import run_folder

COSINE = 0.9
SAMPLE = 16_384
LIST_SIZE = 256
MAX_LISTS = 4_096
SUBSPACES = 8
CODEWORDS = 256
BLOCK = 2_048
BLOCKS = 16
BLOCK_BYTES = 16 << 20
PASSES = 8


class Quantiser(NamedTuple):
    """Coarse centroids (lists by dimensions) and codewords (subspaces by codewords by dimensions)."""

    centroids: np.ndarray
    codewords: np.ndarray


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1), 0)


def k_means(x: np.ndarray, k: int, seed: int) -> np.ndarray:
    """Centroids after a few passes; starts from rows of ``x`` and restarts empty ones."""
    random = np.random.default_rng(seed)
    centroids = x[random.choice(len(x), k, replace=len(x) < k)]
    for _ in range(PASSES):
        own = squared_distances(x, centroids).argmin(1)
        n = np.bincount(own, minlength=k)
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, x)
        centroids = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], x[random.integers(0, len(x), k)])
    return centroids


def _split(x: np.ndarray) -> list[np.ndarray]:
    return np.array_split(x, min(SUBSPACES, x.shape[1]), axis=1)


def fit(sample: np.ndarray, lists: int) -> Quantiser:
    """Centroids and codewords for unit vectors like those of ``sample``."""
    centroids = k_means(sample, lists, 1)
    rest = sample - centroids[squared_distances(sample, centroids).argmin(1)]
    parts = _split(rest)
    words = np.zeros((len(parts), CODEWORDS, parts[0].shape[1]))
    for i, part in enumerate(parts):
        words[i, :, : part.shape[1]] = k_means(part, CODEWORDS, i + 2)
    return Quantiser(centroids, words)


def lists_in_reach(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each unit vector's own list, and a matrix of the lists that can hold vectors linked with it.

    Left out are only lists so far beyond the border between the two centroids
    that no linked vector can lie there.
    """
    distance = squared_distances(x, centroids)
    own = distance.argmin(1)
    apart = np.sqrt(squared_distances(centroids, centroids))[own]
    return own, distance - distance[np.arange(len(x)), own][:, None] <= 2 * apart * np.sqrt(2 - 2 * COSINE) + 1e-6


def encode(x: np.ndarray, own: np.ndarray, quantiser: Quantiser) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(codes, coding error, squared length of the coded vector) of unit vectors in the lists ``own``."""
    rest = x - quantiser.centroids[own]
    codes = np.column_stack([squared_distances(part, quantiser.codewords[i, :, : part.shape[1]]).argmin(1) for i, part in enumerate(_split(rest))])
    coded = decode(own, codes, quantiser)
    return codes.astype(np.uint8), np.linalg.norm(x - coded, axis=1), (coded * coded).sum(1)


def decode(own: np.ndarray, codes: np.ndarray, quantiser: Quantiser) -> np.ndarray:
    """The vectors that codes in the lists ``own`` stand for."""
    widths = [part.shape[1] for part in _split(quantiser.centroids)]
    return quantiser.centroids[own] + np.column_stack([quantiser.codewords[i, codes[:, i], :width] for i, width in enumerate(widths)])


def block_size(n: int, width: int) -> int:
    """Vectors in a block: about ``BLOCKS`` blocks hold all ``n`` vectors, unless a block would take over ``BLOCK_BYTES``."""
    return max(BLOCK, min(-(-n // BLOCKS), BLOCK_BYTES // (8 * width)))


def shelve(sizes: np.ndarray, block: int) -> np.ndarray:
    """The shelf of each list; lists share one as long as it holds well under ``block`` vectors."""
    shelves, shelf, held = np.zeros(len(sizes), np.int64), 0, 0.0
    for i, size in enumerate(sizes.tolist()):
        if held and held + size > 0.8 * block:
            shelf, held = shelf + 1, 0.0
        shelves[i], held = shelf, held + size
    return shelves


class Coded(NamedTuple):
    """Members of lists: their list, codes, coding error and the squared length of the vector that the codes stand for."""

    own: np.ndarray
    codes: np.ndarray
    error: np.ndarray
    square: np.ndarray


def coded_distances(queries: np.ndarray, coded: Coded, quantiser: Quantiser) -> np.ndarray:
    """Squared distances (members by queries) of unit vectors to coded ones, from tables of products with centroids and codewords."""
    lists, place = np.unique(coded.own, return_inverse=True)
    product = (quantiser.centroids[lists].astype(np.float32) @ queries.T)[place]
    for i, part in enumerate(_split(queries)):
        product += (quantiser.codewords[i, :, : part.shape[1]].astype(np.float32) @ part.T)[coded.codes[:, i]]
    return (1 + coded.square).astype(np.float32)[:, None] - 2 * product


def link_block(queries: np.ndarray, members: np.ndarray, coded: Coded, quantiser: Quantiser) -> np.ndarray:
    """Matrix of the pairs (query, member) with a cosine of at least ``COSINE``."""
    linked = np.zeros((len(queries), len(members)), bool)
    reach = ((np.sqrt(2 - 2 * COSINE) + coded.error) ** 2 + 1e-4).astype(np.float32)  # more than single precision is off by
    for at in range(0, len(queries), 128):
        q = queries[at : at + 128]
        may = coded_distances(q.astype(np.float32), coded, quantiser) <= reach[:, None]
        row = np.flatnonzero(may.any(1))
        linked[at : at + 128, row] = may[row].T & (q @ members[row].T >= COSINE)
    return linked


class Side(NamedTuple):
    """The vectors of a block with their ids, and how many links each brings to a vector of the other block."""

    vectors: np.ndarray
    ids: np.ndarray
    copies: np.ndarray


def link_blocks(queries: Side, members: Side, coded: Coded, quantiser: Quantiser) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(id, links, label) for two blocks: the labels lead from each linked vector to all that it is linked with.

    Works on ``BLOCK`` queries and ``BLOCK`` members at a time, and skips queries that look into none of the members' lists.
    """
    order = np.argsort(coded.own, kind="stable")
    members, coded = Side(*(v[order] for v in members)), Coded(*(v[order] for v in coded))
    n, n_members = np.zeros(len(queries.ids), np.int64), np.zeros(len(members.ids), np.int64)
    low, low_members = queries.ids.copy(), members.ids.copy()
    replaced = [np.zeros((0, 2), np.int64)]
    for at in range(0, len(low), BLOCK):
        _, reach = lists_in_reach(queries.vectors[at : at + BLOCK], quantiser.centroids)
        for start in range(0, len(low_members), BLOCK):
            some = slice(start, start + BLOCK)
            rows = at + np.flatnonzero(reach[:, np.unique(coded.own[some])].any(1))
            linked = link_block(queries.vectors[rows], members.vectors[some], Coded(*(v[some] for v in coded)), quantiser)
            linked &= queries.ids[rows][:, None] != members.ids[some]
            if not linked.any():
                continue
            n[rows] += linked @ members.copies[some]
            n_members[some] += queries.copies[rows] @ linked
            for labels, ids, part, new in zip((low, low_members), (queries.ids, members.ids), (rows, some), spanning_labels(linked, low[rows], low_members[some]), strict=True):
                # a label that gives way to a smaller one leads there, for all others that have it
                lost = (labels[part] != new) & (labels[part] != ids[part])
                replaced.append(np.unique(np.column_stack([labels[part][lost], new[lost]]), axis=0))
                labels[part] = new
    chain = np.unique(np.concatenate(replaced), axis=0)
    ids, links, labels = np.r_[queries.ids, members.ids], np.r_[n, n_members], np.r_[low, low_members]
    kept = (links > 0) | (labels != ids)
    return np.r_[ids[kept], chain[:, 0]], np.r_[links[kept], np.zeros(len(chain), np.int64)], np.r_[labels[kept], chain[:, 1]]


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _unit(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    x = np.array(column.to_pylist(), float)
    x /= np.abs(x).max(1, keepdims=True)  # so that squares neither vanish nor overflow
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _link_equal_lengths(vectors: DataFrame, folder: str) -> DataFrame:
    """(embedding, n, component) of the distinct vectors: their links, and the smallest vec_id that links lead to."""
    spark = vectors.sparkSession
    vectors.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    n = distinct.count()
    sample = _unit(pa.array([r.embedding for r in distinct.orderBy(F.xxhash64("id")).limit(SAMPLE).select("embedding").collect()]))
    quantiser = fit(sample, int(min(MAX_LISTS, max(1, len(sample) // 16), -(-n // LIST_SIZE))))
    block = block_size(n, sample.shape[1])
    shelves = shelve(np.bincount(squared_distances(sample, quantiser.centroids).argmin(1), minlength=len(quantiser.centroids)) * (n / len(sample)), block)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                x = _unit(part.column(0))
                own, reach = lists_in_reach(x, quantiser.centroids)
                codes, error, square = encode(x, own, quantiser)
                home = shelves[own]
                # a pair on two shelves is found from the lower one
                probes = [np.unique(shelves[lists & (shelves >= shelf)]) for lists, shelf in zip(reach, home, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(1), part.column(2), pa.array(home), pa.array(own), pa.array([v.tobytes() for v in x]), pa.array([c.tobytes() for c in codes]), pa.array(error), pa.array(square), pa.array(probes, pa.list_(pa.int64()))], ["id", "copies", "shelf", "list", "vector", "codes", "error", "square", "probes"])

    distinct.select("embedding", "id", "copies").mapInArrow(index, "id bigint, copies bigint, shelf bigint, list bigint, vector binary, codes binary, error double, square double, probes array<bigint>").write.parquet(f"{folder}/index")
    indexed = spark.read.parquet(f"{folder}/index")
    queries = spark.read.parquet(f"{folder}/index").select("id", "copies", F.col("shelf").alias("home"), "vector", F.explode("probes").alias("shelf"))
    count = F.ceil(F.count("*") / block)
    searched = indexed.select(F.explode("probes").alias("shelf")).groupBy("shelf").agg(count.alias("q"))
    sizes = F.broadcast(indexed.groupBy("shelf").agg(count.alias("m")).join(searched, "shelf"))  # a row for each shelf
    left = queries.join(sizes, "shelf").select("shelf", block_of("id", "q").alias("i"), every_block("m").alias("j"), "id", "copies", "home", "vector")
    right = indexed.join(sizes, "shelf").select("shelf", every_block("q").alias("i"), block_of("id", "m").alias("j"), "id", "copies", "list", "vector", "codes", "error", "square")
    out = ["id", "n", "label"]

    def search(a: pa.Table, b: pa.Table) -> pa.Table:
        if not a.num_rows or not b.num_rows:
            return pa.table([pa.array([], pa.int64())] * 3, out)
        away = np.array(a["home"], np.int64) != b["shelf"][0].as_py()  # these pairs aren't searched from the other side
        queries = Side(_matrix(a["vector"], float), np.array(a["id"], np.int64), np.where(away, np.array(a["copies"], np.int64), 0))
        members = Side(_matrix(b["vector"], float), np.array(b["id"], np.int64), np.array(b["copies"], np.int64))
        coded = Coded(np.array(b["list"], np.int64), _matrix(b["codes"], np.uint8), np.array(b["error"], float), np.array(b["square"], float))
        return pa.table([pa.array(v) for v in link_blocks(queries, members, coded, quantiser)], out)

    keys = ["shelf", "i", "j"]
    left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, "id bigint, n bigint, label bigint").write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("label").alias("b")), f"{folder}/groups")
    found = distinct.join(links.groupBy("id").agg(F.sum("n").alias("n")), "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
    return found.select("embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "id").alias("component"))


def link_vectors(vectors: DataFrame) -> DataFrame:
    """Link vectors with a cosine of at least ``COSINE``.

    ``vectors`` has vec_id and embedding. Returns one row per row with a vec_id:
    vec_id, n_links (other vectors linked directly), component_id (the smallest
    vec_id that links lead to) and kept (whether that is the row's own). Null
    vectors, zero vectors and those with null or non-finite components link with
    nothing. Vectors link only with those of their length; each length has an index.

    A quantiser is fitted on at most ``SAMPLE`` vectors. Every vector is indexed
    and searched, and no link is missed.
    """
    folder = run_folder(vectors.sparkSession, "vector_links")
    vectors = vectors.where("vec_id is not null").select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    sound = "exists(embedding, x -> x != 0) and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    usable = vectors.where("embedding is not null").where(sound)
    lengths = [row.n for row in usable.select(F.size("embedding").alias("n")).distinct().orderBy("n").collect()]
    if not lengths:
        return vectors.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = reduce(DataFrame.unionByName, [_link_equal_lengths(usable.where(F.size("embedding") == n), f"{folder}/{n}") for n in lengths])
    return vectors.join(found, "embedding", "left").select("vec_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"), F.coalesce(F.col("component") == F.col("vec_id"), F.lit(True)).alias("kept"))


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links all rows of ``embeddings``."""
    return link_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
