"""Groups of linked records, found without gathering links in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstock.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked ``node`` reaches, its ``component``, from links ``a`` and ``b``.

    Works like union-find over a table: in turn, every node hands its larger neighbours and then its smaller
    ones to the smallest that it knows, until each node hangs from its group's smallest id alone.  Direction,
    repeats, links to itself and links with a null don't matter.  A group's smallest id gets no row of its own.
    """
    edges = stored(
        links.filter("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")).distinct(), "links"
    )
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select("node", F.col("parent").alias("component"))
        state = now
        both = edges.select(F.col("node").alias("at"), F.col("parent").alias("near")).union(edges.select("parent", "node"))
        least = both.groupBy("at").agg(F.min("near").alias("least"))
        larger = (
            both.join(least, "at").filter("near > at")
            .select(F.col("near").alias("node"), F.least("at", "least").alias("parent")).distinct()
        )
        least = larger.groupBy("node").agg(F.min("parent").alias("least"))
        smaller = larger.join(least, "node")
        edges = stored(
            smaller.select("node", F.col("least").alias("parent"))
            .union(smaller.filter("parent > least").select(F.col("parent").alias("node"), F.col("least").alias("parent")))
            .distinct(),
            "links",
        )
