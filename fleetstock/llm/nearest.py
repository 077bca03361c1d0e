"""Nearest neighbours by inner product, found through cross-polytope hashing."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetstock.llm.storage import stored

# Hash tables, and the share of signed axes whose buckets a query opens in each.  On vectors without any
# structure, which are the hardest to search, these find 97 in 100 of the 20 nearest.
TABLES = 10
PROBED = 1 / 8
# Vectors of a bucket, and queries to it, that meet in one group at most, on average.
BLOCK = 4096
# Vectors are hashed in ranges of length, each up to so many times as long as its shortest.  Ranges of up to BLOCK
# vectors are searched in full, through a bucket that all queries open.
RANGE = 1.25
FULL = -1
# Queries scored at once.
CHUNK = 256


def rotated(vectors: np.ndarray, table: int) -> np.ndarray:
    """Pseudo-random rotation: three rounds of random signs and a fast Hadamard transform."""
    rows, size = vectors.shape
    signs = np.random.default_rng(table)
    for _ in range(3):
        vectors = vectors * signs.choice([-1.0, 1.0], size)
        width = 1
        while width < size:
            pairs = vectors.reshape(rows, -1, 2, width)
            vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(rows, size)
            width *= 2
        vectors = vectors / np.sqrt(size)
    return vectors


def nearest_axes(vectors: np.ndarray, longest: np.ndarray | float, probes: int) -> np.ndarray:
    """For each vector and table, the ``probes`` nearest of the signed axes, nearest first.

    One more coordinate brings indexed vectors to the ``longest`` length of their range, so that the nearest by
    angle has the largest inner product there.  It is 0 for queries.
    """
    dimensions = vectors.shape[1]
    padded = np.zeros((len(vectors), 1 << dimensions.bit_length()))
    padded[:, :dimensions] = vectors
    padded[:, dimensions] = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
    found = []
    for table in range(TABLES):
        turned = rotated(padded, table)[:, :dimensions]
        axes = np.concatenate([turned, -turned], axis=1)
        found.append(np.argsort(-axes, axis=1, kind="stable")[:, :probes] + table * 2 * dimensions)
    return np.concatenate(found, axis=1)


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def hashed(vectors: DataFrame, ranges: dict[float, int] | None, probes: int) -> DataFrame:
    """``id``, ``vector`` and one row for each ``bucket``.

    ``ranges`` has the greatest length of each range of indexed vectors, ascending, and their number; queries have none.
    """
    tops, small = np.array([*(ranges or [0.0])]), np.array([n <= BLOCK for n in (ranges or {0.0: BLOCK + 1}).values()])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = matrix(batch.column(1))
                own = np.minimum(np.searchsorted(tops, np.sqrt((values**2).sum(axis=1)) * (1 - 1e-12)), len(tops) - 1)
                buckets: list[np.ndarray] = [np.array([FULL], dtype=np.int32)] * len(values)
                rest = np.flatnonzero(~small[own])
                if len(rest):
                    for i, axes in zip(rest.tolist(), nearest_axes(values[rest], tops[own[rest]], probes).astype(np.int32), strict=True):
                        buckets[i] = axes if ranges else np.append(axes, np.int32(FULL))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(buckets, pa.list_(pa.int32()))], names=["id", "vector", "buckets"])

    kind = vectors.schema["vector"].dataType.simpleString()
    return vectors.mapInArrow(assign, f"id long, vector {kind}, buckets array<int>").select("id", "vector", F.explode("buckets").alias("bucket"))


def scorer(nearest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Scores each group's queries, which follow its vectors, and returns the nearest of every query."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, parts, indexed = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy() for i in range(4)], axis=1)
            ids, vectors = batch.column(4).to_numpy(), matrix(batch.column(5))
            edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
            for start, stop in zip(edges, edges[1:], strict=False):
                *own, is_query = keys[start].tolist()
                if own != group:
                    group, parts, indexed = own, [], None
                if not is_query:
                    parts.append((ids[start:stop], vectors[start:stop]))
                    continue
                if not parts:
                    continue
                if indexed is None:
                    indexed = [np.concatenate(part) for part in zip(*parts, strict=True)]
                for at in range(start, stop, CHUNK):
                    end = min(at + CHUNK, stop)
                    yield nearest_of(ids[at:end], vectors[at:end], *indexed, nearest)

    return score


def nearest_of(queries: np.ndarray, asked: np.ndarray, ids: np.ndarray, vectors: np.ndarray, nearest: int) -> pa.RecordBatch:
    order = np.argsort(-(asked @ vectors.T), axis=1, kind="stable")[:, :nearest]
    # Scored again one by one, so that a pair's score doesn't depend on the block it was in.
    scores = (asked[:, None, :] * vectors[order]).sum(axis=2)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.repeat(queries, order.shape[1])), pa.array(ids[order].ravel()), pa.array(scores.ravel())], names=["query", "found", "score"]
    )


def first_rows(rows: DataFrame, by: str, order: list[Column | str], n: int) -> DataFrame:
    """The first ``n`` rows of each ``by``, numbered from 1 as ``rank``."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(by).orderBy(*order))).filter(F.col("rank") <= n)


def scored(indexed: DataFrame, probing: DataFrame, nearest: int) -> DataFrame:
    """The ``nearest`` vectors that each ``query`` has ``found`` in its buckets, and their ``score``."""
    # One row for each bucket, whose number the tables and dimensions bound.
    blocks = [side.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias(name)) for side, name in ((indexed, "n"), (probing, "n_queries"))]
    blocks = F.broadcast(blocks[0].join(blocks[1], "bucket"))

    def dealt(side: DataFrame, own: str, other: str, role: int) -> DataFrame:
        """Each row in one of its own side's blocks, and there for every block of the other side."""
        row = side.join(blocks, "bucket").withColumn("own", F.pmod(F.xxhash64("id"), F.col(own)))
        row = row.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)))
        first, second = ("other", "own") if role else ("own", "other")
        return row.select(F.col("bucket").cast("long"), F.col(first).alias("block"), F.col(second).alias("query_block"), F.lit(role).cast("long").alias("role"), "id", "vector")

    group = ["bucket", "block", "query_block"]
    met = dealt(indexed, "n", "n_queries", 0).unionByName(dealt(probing, "n_queries", "n", 1))
    found = (
        met.repartition(*group).sortWithinPartitions(*group, "role", "id")
        .mapInArrow(scorer(nearest), "query long, found long, score double")
        .groupBy("query", "found").agg(F.max("score").alias("score"))
    )
    return first_rows(found, "query", [F.desc("score"), "found"], nearest).drop("rank")


def search(vectors: DataFrame, is_query: Column, nearest: int = 20, vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """The ``nearest`` other rows by largest inner product for every row of ``vectors`` where ``is_query`` holds.

    Vectors go to the bucket of their nearest signed axis after each of ``TABLES`` pseudo-rotations.  A query
    opens the buckets of several near axes in each table, and what it finds there is ranked by the exact inner
    product in double precision.  Vectors are hashed in ranges of similar length; small ranges, and all vectors
    for queries that find too few, are searched in full.  Equal vectors are hashed and scored once.

    Returns ``query_id``, ``rank`` from 1, ``key`` and ``score``; ties go to the smaller key.  Vectors that are
    null or zero, hold a null or a value that isn't finite, or differ in length from most take no part, nor do
    rows without a key.  Of rows that repeat a key and vector one counts.  Other columns are not read.
    """
    value = F.col("vector")
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), is_query.alias("is_query"))
    valid = rows.filter(F.col("id").isNotNull() & F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0))
    length = valid.agg(F.mode(F.size("vector"), deterministic=True)).first()[0]
    valid = stored(valid.filter(F.size("vector") == F.lit(length)).distinct(), "vectors")
    norm = F.sqrt(F.aggregate(value, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))

    # Of equal vectors, the smallest keys suffice: one more than asked for, as a query doesn't find itself.
    members = first_rows(valid, "vector", ["id"], nearest + 1).groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("members"))
    distinct = stored(members.select(F.col("members")[0].alias("id"), "vector", "members"), "distinct-vectors")
    asked = stored(valid.filter("is_query").select(F.col("id").alias("query_id"), "vector").join(distinct.select("vector", "id"), "vector").select("query_id", "id"), "queries")
    queries = distinct.join(asked.select("id").distinct(), "id", "left_semi").select("id", "vector")

    lengths = distinct.select(norm.alias("norm")).groupBy(F.floor(F.log("norm") / F.log(F.lit(RANGE)))).agg(F.max("norm").alias("top"), F.count(F.lit(1)).alias("n"))
    # One row for each range that has vectors.
    ranges = {r["top"]: r["n"] for r in lengths.orderBy("top").collect()}
    everything = distinct.select("id", "vector")
    probing = hashed(queries, None, max(1, round(2 * (length or 1) * PROBED)))
    best = stored(scored(hashed(everything, ranges, 1), probing, nearest + 1), "best")
    enough = best.groupBy("query").count().filter(F.col("count") >= min(nearest + 1, sum(ranges.values()))).select(F.col("query").alias("id"))
    lacking = stored(queries.join(enough, "id", "left_anti"), "lacking-queries")
    if not lacking.isEmpty():
        full = F.lit(FULL).alias("bucket")
        again = scored(everything.select("*", full), lacking.select("*", full), nearest + 1)
        best = best.join(lacking.select(F.col("id").alias("query")), "query", "left_anti").unionByName(again)
    listed = best.join(distinct.select(F.col("id").alias("found"), "members"), "found").select("query", "score", F.explode("members").alias("found"))
    listed = first_rows(listed, "query", [F.desc("score"), "found"], nearest + 1).drop("rank")
    answers = stored(listed, "nearest")
    others = asked.join(answers, asked["id"] == answers["query"]).filter("found != query_id")
    return first_rows(others, "query_id", [F.desc("score"), "found"], nearest).select("query_id", "rank", F.col("found").alias(key), "score")
