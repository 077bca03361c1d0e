"""A bounded filter that spares most rows of a large table the shuffle of a join with a few keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bits of the filter, in words of 64: 2 MB of bits in 262,144 rows at most, whatever the number of keys.
FILTER_BITS = 1 << 24


def possible_members(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` and a column ``possible``, false where ``key`` is surely not among ``keys``.

    Every key sets the bit of its hash.  The more keys there are, the more other rows are possible too, so an
    exact join decides about those where it matters.  A null key is never possible.
    """
    bit = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    mask = F.expr(f"shiftleft(1L, cast(pmod(xxhash64(`{key}`), 64) as int))")
    words = keys.filter(F.col(key).isNotNull()).groupBy(F.floor(bit / 64).alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    word = F.when(F.col(key).isNotNull(), F.floor(bit / 64))
    joined = rows.withColumn("_word", word).join(F.broadcast(words), "_word", "left")
    return joined.withColumn("possible", F.coalesce(F.col("_bits").bitwiseAND(mask) != 0, F.lit(False))).drop("_word", "_bits")


def without(rows: DataFrame, dropped: DataFrame, key: str) -> DataFrame:
    """``rows`` whose ``key`` isn't in ``dropped``; only those that may be are shuffled."""
    marked = possible_members(rows.select(F.struct(*map(F.col, rows.columns)).alias("row"), F.col(key).alias("key")), dropped.select(F.col(key).alias("key")), "key")
    checked = marked.filter("possible").join(dropped.select(F.col(key).alias("key")), "key", "left_anti")
    return marked.filter("not possible").select("row.*").unionByName(checked.select("row.*"))
