"""Reports over the tables of a data folder, each by one of the operators beside this module."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstock.llm import (
    bpe,
    collocations,
    exact_duplicates,
    language,
    line_duplicates,
    mixing,
    near_duplicates,
    nearest,
    secret_scan,
    sharding,
    token_counts,
)
from fleetstock.llm.storage import new_folder, table

# Documents above this many tokens don't fit a training sequence.
TOKEN_LIMIT = 2048


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    encoded = bpe.encode_documents(table(spark, data_dir, "documents"))
    return encoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of near-equal bytes that never separate equal texts."""
    return sharding.shard_documents(table(spark, data_dir, "documents"), shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of credentials in each document."""
    spans = F.col("spans")

    def places(of: Column) -> Column:
        return F.array_join(F.transform(of, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return secret_scan.scan_documents(table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count, secret_scan.KINDS),
        F.sha2(places(F.filter(spans, lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        places(spans).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learned from two thirds of the labelled documents."""
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 3 == 1
    model = language.learn_languages(docs.filter(~held_out))
    return language.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with sources weighted 5, 2, 1 takes."""
    return mixing.mix_sources(table(spark, data_dir, "documents"))[0]


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a training sequence.

    Starts with an empty cache of its own; pipelines that run again pass a lasting folder to the operator.
    """
    counts = token_counts.count_tokens(
        table(spark, data_dir, "documents"),
        cache=new_folder(spark, "token-counts"),
        tokenizer=os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
    )
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are copies but for white space, and which copy stays."""
    return exact_duplicates.exact_duplicates(table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share most of their wording, and the document that stays."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest.search(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def repeated_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each document that another line repeats, word for word or nearly."""
    return line_duplicates.repeated_lines(table(spark, data_dir, "documents"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.collocations(table(spark, data_dir, "documents"))
