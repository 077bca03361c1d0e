"""Shards of near-equal size that never separate equal texts."""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetstock.llm.storage import stored

# Texts are ordered by hash and grouped by its first bits into this many atomic cells at most.
CELL_BITS = 14
# Rows of a cell are numbered in so many parts at once, as one text may hold a large share of all rows.
SLICES = 64


def balanced_cuts(sizes: list[int], parts: int) -> list[int]:
    """Cut ordered sizes into ``parts`` runs whose largest total is as small as possible.

    Returns the index at which each run but the first begins.  The smallest feasible capacity is found by
    binary search, filling runs greedily to check each; of the cuts within that capacity, those nearest to
    equal totals are taken.
    """
    ends = [0, *accumulate(sizes)]

    def filled(capacity: int) -> list[int]:
        at = [0]
        for _ in range(parts):
            at.append(bisect_right(ends, ends[at[-1]] + capacity) - 1)
        return at

    low, high = max(sizes, default=0), ends[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if filled(middle)[-1] == len(sizes) else (middle + 1, high)
    # Earliest cuts from which the rest still fits, found by filling from the end.
    earliest, end = [], len(sizes)
    for _ in range(parts - 1):
        end = next_start(ends, end, low)
        earliest.append(end)
    cuts = [0]
    for part, first in enumerate(reversed(earliest), 1):
        last = bisect_right(ends, ends[cuts[-1]] + low) - 1
        first = max(first, cuts[-1])
        even = ends[-1] * part // parts
        near = min(max(bisect_right(ends, even) - 1, first), last)
        if near < last and abs(ends[near + 1] - even) < abs(ends[near] - even):
            near += 1
        cuts.append(near)
    return cuts[1:]


def next_start(ends: list[int], end: int, capacity: int) -> int:
    """The earliest start of a run that stops at ``end`` and holds ``capacity`` at most."""
    return bisect_right(ends, ends[end] - capacity - 1)


def shard_documents(docs: DataFrame, shards: int = 8, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Put every document into one of ``shards`` shards with near-equal bytes, and number each shard's rows.

    A document's size is its text's UTF-8 bytes plus 1.  Equal texts share a hash cell and so a shard; a
    single text that exceeds an even share makes its shard larger.  The driver sees only the totals of at most
    ``2 ** CELL_BITS`` cells.  Returns ``key``, ``size``, ``text_crc32``, ``shard`` (from 0) and ``slot`` (from
    0, without gaps).  A null text counts as empty; repeated rows get slots of their own; with fewer texts than
    shards some shards stay empty.  Other columns are not read.
    """
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = stored(
        docs.select(
            F.col(key),
            (F.octet_length(content) + F.lit(1)).cast("long").alias("size"),
            F.crc32(F.encode(content, "UTF-8")).alias("text_crc32"),
            F.shiftrightunsigned(F.xxhash64(content), 64 - CELL_BITS).cast("int").alias("cell"),
            F.pmod(F.xxhash64(F.col(key)), F.lit(SLICES)).alias("slice"),
        ),
        "shard-sizes",
    )
    cells = sorted((r["cell"], r["size"]) for r in rows.groupBy("cell").agg(F.sum("size").alias("size")).collect())
    starts = [cells[cut][0] for cut in balanced_cuts([size for _, size in cells], shards) if cut < len(cells)]
    shard: Column = F.lit(0)
    for start in starts:
        shard = shard + (F.col("cell") >= start).cast("int")
    placed = rows.withColumn("shard", shard)
    part = ["shard", "cell", "slice"]
    before = Window.partitionBy("shard").orderBy("cell", "slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy(part).agg(F.count(F.lit(1)).alias("n")).select(
        *part, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")
    )
    within = Window.partitionBy(part).orderBy(key, "size", "text_crc32")
    return (
        placed.withColumn("place", F.row_number().over(within))
        .join(offsets, part)
        .select(key, "size", "text_crc32", "shard", (F.col("offset") + F.col("place") - 1).alias("slot"))
    )
