"""Credentials left in texts: known forms, and strings too random for a language-model vocabulary."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstock.llm.bpe import slices

# Kinds of span, in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGN_CHARS = 8
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
# Strings without spaces that are tested for randomness if they hold a letter.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}")
# Digests (MD5 to SHA-512) and UUIDs are random by nature but no secrets.
KNOWN = re.compile(
    r"(?i:(?:md5|sha\d*)[-_=]?)?(?:[0-9A-Fa-f]{32}|[0-9A-Fa-f]{40}|[0-9A-Fa-f]{56}|[0-9A-Fa-f]{64}|[0-9A-Fa-f]{96}|[0-9A-Fa-f]{128})"
    r"|[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"
)
# Random letters and digits take a token for every 1.2 to 1.9 characters, names and numbers fewer tokens.
CHARS_PER_TOKEN = 2.0
# Shorter strings and those without digits may be rare words, which keep above this; random letters take a token for
# every 1.2 to 1.8.
LONG_CHARS, CHARS_PER_WORD_TOKEN = 20, 1.7
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def vocabulary(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file's content; made once in each process."""
    tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("secrets", pat_str=SPLIT, mergeable_ranks=tokens, special_tokens={})


def is_random(string: str, encoding: tiktoken.Encoding) -> bool:
    """Whether the vocabulary knows only short parts of ``string``."""
    mixed = len(string) >= LONG_CHARS and any(map(string.__contains__, "0123456789"))
    return len(string) < (CHARS_PER_TOKEN if mixed else CHARS_PER_WORD_TOKEN) * len(encoding.encode_ordinary(string))


def find_secrets(text: str, encoding: tiktoken.Encoding) -> list[tuple[int, int, int]]:
    """Start, kind (its place in ``KINDS``) and end of every span, in order."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_CHARS]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    known = sorted((start, end) for start, _, end in found)
    passed = covered = 0
    for m in CANDIDATE.finditer(text):
        while passed < len(known) and known[passed][0] < m.end():
            covered = max(covered, known[passed][1])
            passed += 1
        if covered <= m.start() and not KNOWN.fullmatch(m[0]) and is_random(m[0], encoding):
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def scan_documents(docs: DataFrame, ranks: str | None = None, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Find credentials in whole texts: ``key`` and ``spans``, an array of (kind, start, end).

    ``assign`` is a value of 8 characters or more given to a name such as ``password``; ``access`` an access key
    id; ``hex`` 32 or more hexadecimal digits; ``random`` a string of 16 characters or more, with a letter, that the vocabulary
    splits into unusually short tokens, unless it has the form of a digest or UUID or overlaps another span.
    Spans count characters from 0 and exclude their end.

    ``ranks`` is the path of a vocabulary in tiktoken's format, by default ``byte_bpe_50k.tiktoken`` in the
    folder that ``TOKENIZER_DIR`` names.  A null or empty text has no spans; repeated rows give repeated
    results; other columns are not read.
    """
    with open(ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        content = file.read()
    rows = docs.select(F.col(key), F.col(text).cast("string").alias("_text"))
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = vocabulary(content)
        for batch in batches:
            for part in slices(batch):
                spans = [
                    [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in find_secrets(value or "", encoding)]
                    for value in part.column(1).to_pylist()
                ]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(spans, pa.list_(span))], names=[key, "spans"])

    kind = rows.schema[key].dataType.simpleString()
    return rows.mapInArrow(scan, f"`{key}` {kind}, spans array<struct<kind:string,start:bigint,end:bigint>>")
