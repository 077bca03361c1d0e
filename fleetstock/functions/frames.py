"""DataFrame helpers: best row per key and repeatable key allocation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ID_BUCKETS = 256


def top1(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per ``keys`` under ``order`` (ties must be broken by ``order``).

    Written as ``row_number() == 1`` so Catalyst plans a ``WindowGroupLimit``:
    each map task keeps only its best row per key before the shuffle, which
    bounds the shuffled data even when one key holds a large share of rows.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def number_rows(df: DataFrame, id_col: str, base: Column | int, order: Sequence[str]) -> DataFrame:
    """Add ``id_col`` = ``base`` + the place of each row (from 1) in ascending ``order``, which tells rows apart.

    Rows are dealt into sorted ranges, as many as the session's shuffle partitions, and numbered within each; the
    sizes of the ranges before it give each one's offset.  The sorted rows are checkpointed, as the ranges are sampled
    and may fall elsewhere when they are computed again; the numbers don't depend on where they fall.
    """
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    # Spark numbers rows from 2**33 times their partition's index.
    part, place = F.shiftright("_place", 33), F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_offset"))
    base_col = F.lit(base) if isinstance(base, int) else base
    # One row per partition, so the offsets are small at any data size.
    numbered = placed.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return numbered.withColumn(id_col, (base_col + F.col("_offset") + place + 1).cast("bigint")).drop("_part", "_place", "_offset")


def allocate_ids(df: DataFrame, id_col: str, base: Column | int, key: str, buckets: int = ID_BUCKETS) -> DataFrame:
    """Add ``id_col`` = ``base`` + a dense numbering 1..n of ``df``'s rows.

    ``key`` is a non-negative integer column that identifies a row.  The
    numbering is repeatable (it depends only on key values) and needs no
    global window: rows are numbered within buckets ``key % buckets``, and
    each bucket is offset by the total size of the buckets before it.  The
    offset table has at most ``buckets`` rows, so broadcasting it is safe at
    any data size.  The same rule is easy to state in SQL:
    ``base + offset(key % B) + row_number() OVER (PARTITION BY key % B ORDER BY key)``.
    """
    keyed = df.withColumn("_bucket", F.pmod(F.col(key), F.lit(buckets)))
    w = Window.partitionBy("_bucket").orderBy(F.col(key))
    keyed = keyed.withColumn("_rn", F.row_number().over(w))
    sizes = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_bucket",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    base_col = F.lit(base) if isinstance(base, int) else base
    out = keyed.join(F.broadcast(offsets), "_bucket").withColumn(
        id_col, (base_col + F.col("_offset") + F.col("_rn")).cast("bigint")
    )
    return out.drop("_bucket", "_rn", "_offset")


def allocate_ids_sql(key: str, base_sql: str, source: str, buckets: int = ID_BUCKETS) -> str:
    """The ``allocate_ids`` rule as a SQL select over ``source`` adding column ``new_id``."""
    return f"""
    (SELECT s.*, CAST(({base_sql}) + COALESCE(o.off, 0) + s._rn AS BIGINT) AS new_id
       FROM (SELECT *, {key} % {buckets} AS _b,
                    row_number() OVER (PARTITION BY {key} % {buckets} ORDER BY {key}) AS _rn
               FROM {source}) s
       JOIN (SELECT _b, SUM(n) OVER (ORDER BY _b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS off
               FROM (SELECT {key} % {buckets} AS _b, COUNT(*) AS n FROM {source} GROUP BY 1) t) o
         ON o._b = s._b)"""


def max_or_zero(df: DataFrame, col: str) -> Column:
    """Scalar subquery: the largest ``col`` of ``df``, 0 when empty."""
    return df.agg(F.coalesce(F.max(col), F.lit(0)).cast("bigint")).scalar()


def join_sparse(rows: DataFrame, other: DataFrame, keys: list[str], spread: str) -> DataFrame:
    """Left join on ``keys``, the last of which many ``rows`` lack.

    A plain join gathers all rows whose key is NULL in one task, though they match nothing.  Here they are
    dealt out by ``spread``, a column of whole numbers with many values.
    """
    matched = other.withColumnsRenamed({key: f"_of_{key}" for key in keys})
    dealt = rows.withColumn("_dealt", F.coalesce(keys[-1], spread))
    same = [F.col(key) == F.col(f"_of_{key}") for key in keys]
    joined = dealt.join(matched, [F.col("_dealt") == F.col(f"_of_{keys[-1]}"), *same], "left")
    return joined.drop("_dealt", *(f"_of_{key}" for key in keys))
