"""From raw documents to token ids for training: clean, de-duplicate, mix and encode.

``STAGES`` lists the stages in order.  Each takes the session, the documents that the stage before it kept and
the data folder, and all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstock.llm.bpe import encode_documents
from fleetstock.llm.exact_duplicates import exact_duplicates
from fleetstock.llm.language import NONE, identify_languages, learn_languages
from fleetstock.llm.membership import without
from fleetstock.llm.mixing import mix_sources
from fleetstock.llm.near_duplicates import near_duplicates
from fleetstock.llm.storage import stored, table


def drop(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rejected ids, which are written first as they are read twice."""
    return without(docs, stored(rejected.select("doc_id").distinct(), "rejected"), "doc_id")


def keep_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter, and those that fit none of the languages that the labels teach, if any."""
    model = learn_languages(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return drop(docs, identify_languages(docs, model).filter((F.col("lang_pred") == NONE) | (F.col("fit") < 0)))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of the documents that are equal but for white space, and one row of each repeated id."""
    unique = stored(drop(docs, exact_duplicates(docs).filter(~F.col("kept"))), "unique")
    repeated = stored(unique.groupBy("doc_id").count().filter("count > 1").select("doc_id"), "repeated-ids")
    once = unique.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return without(unique, repeated, "doc_id").unionByName(once)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its wording."""
    return drop(docs, near_duplicates(docs).filter(~F.col("kept")))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as the mix uses it, in whole or in part: not at all, once or twice."""
    uses = mix_sources(docs)[0].filter("taken > 0").select("doc_id", F.ceil(F.col("taken") / F.col("size")).cast("int").alias("uses"))
    repeated = docs.join(uses.withColumn("use", F.explode(F.sequence(F.lit(1), "uses"))), "doc_id")
    return repeated.select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document of the mix, as little-endian 32-bit integers."""
    ids = encode_documents(docs).select("doc_id", "token_ids")
    return ids.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("language", keep_languages),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``, writing each one's result."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
