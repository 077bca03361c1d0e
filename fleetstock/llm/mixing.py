"""A training mix that draws each source in proportion to a target weight."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetstock.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
# Slots of the schedule; a source's share of them follows its target to within a few slots.
SLOTS = 1 << 16
GOLDEN_RATIO = (5**0.5 - 1) / 2
# Documents of a source are laid out in this many stretches, so that no task holds a whole source.
STRETCHES = 1024


def target_sizes(sizes: Sequence[int], weights: Sequence[float], share: float, most: float) -> list[float]:
    """Split ``share`` of all sizes by weight, giving no source more than ``most`` times its size.

    What a source can't take is shared again among the others by weight, until every target fits.
    """
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), share * sum(sizes)
    while open_:
        total = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / total > most * sizes[i]}
        for i in full or open_:
            targets[i] = most * sizes[i] if full else left * weights[i] / total
        left -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


def cycle_weights(names: Sequence[str | None]) -> list[float]:
    """Weights 5, 2, 1, repeating over the ordered sources."""
    return [(5.0, 2.0, 1.0)[i % 3] for i in range(len(names))]


def mix_sources(
    docs: DataFrame,
    weights: Callable[[Sequence[str | None]], Sequence[float]] = cycle_weights,
    share: float = 1.5,
    most: float = 2.0,
    text: str = "text",
    key: str = "doc_id",
    source: str = "source",
) -> tuple[DataFrame, DataFrame]:
    """Schedule stretches of documents so that any part of the mix is near the target weights.

    The fractional parts of multiples of the golden ratio spread evenly over [0, 1); mapped through the
    sources' cumulative targets they name the source of each of ``SLOTS`` slots.  Every source's documents are
    shuffled by hash and cut into blocks of equally many words, and its n-th slot takes its n-th block; a
    source whose target exceeds its size starts again from its first block.

    Returns two frames.  The first has every document's ``key``, ``size`` (words), ``source_size`` and
    ``target`` of its source and ``taken``, the words that the mix takes of it.  The second is the mix: ``slot``,
    ``key``, ``pass`` (0 for the first use of a document, 1 for the second) and ``first`` and ``last``, the
    words to take.

    ``weights`` maps the sources in code-point order, null last, to their weights.  A document with a null or
    blank text has size 0 and isn't taken.  Rows that repeat a key and source count as one document of their
    summed size.  Reruns give the same mix.  The driver holds one total per source.
    """
    spark = docs.sparkSession
    placed = stored(
        docs.select(
            F.col(key).alias("key"),
            F.col(source).cast("string").alias("source"),
            F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.pmod(F.xxhash64(F.lit("mix"), F.col(key)), F.lit(STRETCHES)).alias("stretch"),
        ),
        "mix-sizes",
    )
    totals = placed.groupBy("source").agg(F.sum("size").alias("size")).collect()
    totals.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode("utf-32-be")))
    names, sizes = [r["source"] for r in totals], [r["size"] for r in totals]
    targets = target_sizes(sizes, weights(names), share, most)
    bounds, reached = [], 0.0
    for target in targets:
        reached += target
        bounds.append(reached / max(sum(targets), 1.0))
    listed = [
        {"name": name, "number": i, "source_size": size, "target": target}
        for i, (name, size, target) in enumerate(zip(names, sizes, targets, strict=True))
    ]
    kind = "array<struct<name:string,number:int,source_size:bigint,target:double>>"
    sources = spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(listed)), kind)))

    # The source of each slot, and the slot's rank within the source; small sources get one slot at least.
    point = (F.col("id") + 1) * F.lit(GOLDEN_RATIO)
    limits = F.from_json(F.lit(json.dumps(bounds[:-1])), "array<double>")
    drawn = spark.range(SLOTS).select(
        F.col("id").alias("slot"), F.size(F.filter(limits, lambda b: b <= point - F.floor(point))).alias("number")
    )
    spare = sources.select((F.col("number") + SLOTS).cast("long").alias("slot"), "number").join(drawn, "number", "left_anti")
    slots = drawn.unionByName(spare.select("slot", "number")).withColumn(
        "block", F.row_number().over(Window.partitionBy("number").orderBy("slot")) - 1
    )
    lengths = slots.groupBy("number").agg(F.count(F.lit(1)).alias("n")).join(sources, "number").select(
        "name", "number", "source_size", "target",
        F.round("target").cast("long").alias("wanted"),
        F.greatest(F.ceil(F.round("target") / F.col("n")), F.lit(1)).cast("long").alias("block_size"),
    )

    # Where each document begins in its source's shuffled order, in words.
    by_stretch = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("source", "stretch").agg(F.sum("size").alias("words")).select(
        F.col("source").alias("of"), F.col("stretch").alias("at"), F.coalesce(F.sum("words").over(by_stretch), F.lit(0)).alias("offset")
    )
    within = Window.partitionBy("source", "stretch").orderBy(F.xxhash64("key"), "key").rowsBetween(Window.unboundedPreceding, -1)
    laid = (
        placed.groupBy("source", "stretch", "key").agg(F.sum("size").alias("size"))
        .withColumn("within", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("stretch") == F.col("at")))
        .withColumn("start", F.col("offset") + F.col("within"))
        .drop("of", "at")
        .join(F.broadcast(lengths), F.col("source").eqNullSafe(F.col("name")))
    )
    passes = laid.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(max(0, int(-(-most // 1)) - 1)))))
    begin = F.col("start") + F.col("pass") * F.col("source_size")
    end = F.least(begin + F.col("size"), F.col("wanted"))
    pieces = (
        passes.select("key", "number", "pass", "block_size", begin.alias("begin"), end.alias("end"))
        .filter("begin < end")
        .withColumn("block", F.explode(F.expr("sequence(begin div block_size, (end - 1) div block_size)")))
        .join(slots, ["number", "block"])
        .select(
            "slot", F.col("key").alias(key), "pass",
            (F.greatest("begin", F.col("block") * F.col("block_size")) - F.col("begin")).alias("first"),
            (F.least("end", (F.col("block") + 1) * F.col("block_size")) - F.col("begin") - 1).alias("last"),
        )
    )
    mix = stored(pieces, "mix")
    taken = mix.groupBy(F.col(key).alias("of")).agg(F.sum(F.col("last") - F.col("first") + 1).alias("taken"))
    per_document = laid.join(taken, F.col("key") == F.col("of"), "left").select(
        F.col("key").alias(key), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )
    return per_document, mix
