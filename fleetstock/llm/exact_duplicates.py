"""Exact duplicates by sorting contents, so that equal ones meet as neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstock.llm.storage import stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"
# Contents are ordered by their first characters, then by digest, which keeps the sampled splitters small.
PREFIX_CHARS = 40
# Slices of one content: copies of a hot one are sorted and combined in so many places at once.
SLICES = 64


def exact_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Group documents whose texts are identical once white space is deleted.

    Contents are range-partitioned at sampled splitters and sorted, which places equal ones side by side; each
    run of neighbours that compare equal in full becomes one row.  Copies of a frequent content are spread over
    ``SLICES`` ranges by key, and the few rows left of each are combined by digest.

    Returns ``key``, ``keep_id`` (of the copy with the most characters, then the smallest key), ``group_size``,
    ``kept`` and ``text_sha256`` of the content, one row per row of ``docs``.  A null text counts as empty.
    A null key is kept only where no copy has one.  Rows that repeat a key with equal text share its fate.
    Other columns are not read.
    """
    original = F.coalesce(F.col(text).cast("string"), F.lit(""))
    content = F.regexp_replace(original, WHITE_SPACE, "")
    digest = F.sha2(F.encode(content, "UTF-8"), 256).alias("text_sha256")
    copies = docs.select(
        F.substring(content, 1, PREFIX_CHARS).alias("prefix"),
        digest,
        content.alias("content"),
        F.pmod(F.xxhash64(F.col(key)), F.lit(SLICES)).alias("slice"),
        F.struct((-F.length(original)).alias("shortness"), F.col(key).isNull().alias("keyless"), F.col(key).alias("id")).alias("best"),
    )
    order = ["prefix", "text_sha256", "slice", "content"]
    runs = (
        copies.repartitionByRange(*order[:3])
        .sortWithinPartitions(*order)
        .groupBy(*order)
        .agg(F.min("best").alias("best"), F.count(F.lit(1)).alias("copies"))
    )
    groups = stored(
        runs.groupBy("text_sha256").agg(F.min("best")["id"].alias("keep_id"), F.sum("copies").alias("group_size")),
        "equal-texts",
    )
    return (
        docs.select(F.col(key), digest)
        .join(groups, "text_sha256")
        .select(key, "keep_id", "group_size", F.col(key).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    )
