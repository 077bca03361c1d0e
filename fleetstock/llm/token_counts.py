"""Token counts that are worked out once per text and tokenizer, then looked up."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fleetstock.llm.bpe import WordBpe, slices

CACHE_SCHEMA = "content_digest string, tokenizer_digest string, n_tokens long"
SPACE_RUNS = r"[\x20\x09-\x0D]+"


def drops_space(definition: bytes) -> bool:
    """Whether a JSON vocabulary is of the word kind, for which any white space is like one space."""
    model = json.loads(definition)
    return bool(model["model"].get("end_of_word_suffix")) and '"\\\\s+"' in json.dumps(model["normalizer"])


@lru_cache(maxsize=2)
def counter(definition: bytes, kind: str) -> Callable[[list[str]], list[int]]:
    """Counts the tokens of texts; made once in each process."""
    if kind == "model":
        pieces = SentencePieceProcessor(model_proto=definition)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
    if kind == "words":
        words = WordBpe(definition.decode())
        return lambda texts: [len(ids) // 4 for ids in words.encode(texts)]
    tokenizer = Tokenizer.from_str(definition.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e.ids) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def count_tokens(docs: DataFrame, cache: str, tokenizer: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every text, by the tokenizer file ``tokenizer``.

    ``cache`` is a folder that all executors share, made on first use.  It holds counts by digest of the text
    and digest of the tokenizer file, so another version of a tokenizer never meets old counts.  Only texts
    without a count are encoded, each once however often it occurs, and their counts are appended.  Runs that
    append the same texts at the same time do no harm.

    The file ends in ``.json`` (tokenizers) or ``.model`` (sentencepiece).  No begin, end or other special
    tokens are added.  A null text counts as empty; repeated rows give repeated results; other columns are
    not read.
    """
    spark = docs.sparkSession
    with open(tokenizer, "rb") as file:
        definition = file.read()
    kind = "model" if tokenizer.endswith(".model") else "words" if drops_space(definition) else "json"
    version = hashlib.sha256(definition).hexdigest()
    original = F.coalesce(F.col(text).cast("string"), F.lit(""))
    content = F.regexp_replace(original, SPACE_RUNS, " ") if kind == "words" else original
    digest = F.sha2(F.encode(content, "UTF-8"), 256).alias("content_digest")

    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)

    def counts() -> DataFrame:
        stored = spark.read.schema(CACHE_SCHEMA).parquet(cache).filter(F.col("tokenizer_digest") == version)
        return stored.groupBy("content_digest").agg(F.max("n_tokens").alias("n_tokens"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(definition, kind)
        for batch in batches:
            for part in slices(batch):
                n = pa.array(count(part.column(1).to_pylist()), pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([version] * len(n)), n], names=CACHE_NAMES)

    distinct = docs.select(digest, content.alias("content")).groupBy("content_digest").agg(F.any_value("content").alias("content"))
    missing = distinct.join(counts(), "content_digest", "left_anti")
    missing.mapInArrow(encode, CACHE_SCHEMA).write.mode("append").parquet(cache)
    return (
        docs.select(F.col(key), F.octet_length(original).cast("long").alias("n_bytes"), digest)
        .join(counts(), "content_digest")
        .drop("content_digest")
    )


CACHE_NAMES = [column.split()[0] for column in CACHE_SCHEMA.split(", ")]
