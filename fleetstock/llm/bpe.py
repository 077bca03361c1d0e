"""Byte-pair encoding of whole texts and decoding back, with numpy merge rounds.

The encoder handles vocabularies of the word kind: texts are composed (NFC), lower-cased and split into
words that never span white space, and a word's last symbol carries an end mark.  White space therefore
separates independent chunks.  Each task encodes a chunk once and keeps the result for its next texts.

New words are merged together: the symbols of all of them lie in one flat array, and each round finds every
word's lowest-ranked pair by binary search over the sorted pair keys and merges it wherever it occurs.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, pre_tokenizers

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
WORD = regex.compile(PATTERN + r"|\n")
# Latin letters and common signs, on which all Unicode versions agree.
FAMILIAR = regex.compile("[!-~\xa1-\u024f\u2010-\u2027\u2030-\u205e]+")
# str.split() also splits at these four, which the vocabulary treats as ordinary symbols.
NOT_SPACE = regex.compile("[\x1c-\x1f]")
# Chunks a task remembers before it starts afresh, about 150 MB.
CACHE_CHUNKS = 700_000
# Characters of text whose new words are merged together.
SLICE_CHARS = 4_000_000
NO_RANK = np.iinfo(np.int32).max


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in vocabulary files."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def read_text(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


class WordBpe:
    """Encoder and decoder of one vocabulary; ``definition`` is the text of its JSON file."""

    def __init__(self, definition: str):
        self.definition = definition
        self.cache: dict[str, bytes] = {}

    def __reduce__(self):
        return WordBpe, (self.definition,)

    @cached_property
    def rules(self) -> dict:
        """Arrays of the merge rules, built once in each process that encodes."""
        model = json.loads(self.definition)
        added = {t["content"]: t["id"] for t in model["added_tokens"]}
        model = model["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        left, right = (np.array([vocab[pair[i]] for pair in pairs], dtype=np.int64) for i in (0, 1))
        merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        # Merging all occurrences of a pair at once equals merging them one by one only if a symbol is
        # formed by a single rule and used by later rules alone.
        formed = np.full(len(vocab) + len(added), -1)
        formed[merged] = np.arange(len(pairs))
        if len(np.unique(merged)) < len(pairs) or (np.maximum(formed[left], formed[right]) >= np.arange(len(pairs))).any():
            raise ValueError("the vocabulary has merges that use a symbol before it is formed")
        keys = left << 32 | right
        order = np.argsort(keys)
        symbols = byte_symbols()
        names = {i: token for token, i in (vocab | added).items()}
        return {
            "keys": keys[order],
            "ranks": order.astype(np.int32),
            "merged": merged[order],
            "inner": np.array([vocab[s] for s in symbols], dtype=np.int64),
            "last": np.array([vocab[s + end] for s in symbols], dtype=np.int64),
            "names": [names.get(i, "") for i in range(max(names) + 1)],
            "added": added,
            "normal": Tokenizer.from_str(self.definition).normalizer,
            "split": pre_tokenizers.Split(Regex(PATTERN), "removed", invert=True),
            "special": regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None,
        }

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word, as little-endian 32-bit integers."""
        rules = self.rules
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        raw = np.frombuffer(b"".join(words), dtype=np.uint8)
        ends = np.cumsum(lengths)
        symbols = rules["inner"][raw]
        symbols[ends - 1] = rules["last"][raw[ends - 1]]
        owner = np.repeat(np.arange(len(words)), lengths)
        # The rule for each symbol and its right neighbour, and that rule's rank.
        rule, rank = np.zeros(len(symbols), dtype=np.int64), np.full(len(symbols), NO_RANK, dtype=np.int32)

        def look_up(at: np.ndarray) -> None:
            at = at[(at >= 0) & (at < len(symbols) - 1)]
            key = symbols[at] << 32 | symbols[at + 1]
            found = np.minimum(np.searchsorted(rules["keys"], key), len(rules["keys"]) - 1)
            known = (rules["keys"][found] == key) & (owner[at] == owner[at + 1])
            rule[at], rank[at] = found, np.where(known, rules["ranks"][found], NO_RANK)

        look_up(np.arange(len(symbols)))
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(owner)))
            ready = best == NO_RANK
            if ready.any():
                done.append((owner[ready], symbols[ready]))
            hit = np.flatnonzero((rank == best) & ~ready)
            # In a run of one repeated symbol, pairs overlap; every other one is merged, from the left.
            run = np.flatnonzero(np.diff(hit, prepend=-2) != 1)
            place = np.arange(len(hit)) - np.repeat(run, np.diff(run, append=len(hit)))
            hit = hit[place % 2 == 0]
            symbols[hit] = rules["merged"][rule[hit]]
            keep = ~ready
            keep[hit + 1] = False
            new = np.cumsum(keep)[hit] - 1
            symbols, owner, rule, rank = symbols[keep], owner[keep], rule[keep], rank[keep]
            rank[new] = NO_RANK
            look_up(np.concatenate([new - 1, new]))
        owner, symbols = (np.concatenate(part) for part in zip(*done, strict=True)) if done else (np.empty(0, int),) * 2
        order = np.argsort(owner, kind="stable")
        packed = symbols[order].astype("<u4").tobytes()
        stops = (4 * np.cumsum(np.bincount(owner, minlength=len(words)))).tolist()
        return [packed[a:b] for a, b in zip([0, *stops], stops, strict=False)]

    def words(self, text: str) -> list[str]:
        """The words of a text in familiar letters; line feeds are kept as words of their own."""
        return WORD.findall(unicodedata.normalize("NFC", text).lower())

    def rare_words(self, chunk: str) -> list[str]:
        """A chunk's words and special tokens, split with the library's own Unicode tables."""
        parts = self.rules["special"].split(chunk) if self.rules["special"] else [chunk]
        split, normal = self.rules["split"], self.rules["normal"]
        return [
            word
            for part in parts
            for word in ([part] if part in self.rules["added"] else [w for w, _ in split.pre_tokenize_str(normal.normalize_str(part))])
        ]

    def learn(self, chunks: set[str]) -> None:
        """Encode ``chunks`` and remember their ids."""
        rare = [chunk for chunk in chunks if "<|" in chunk or not FAMILIAR.fullmatch(chunk)]
        plain = list(chunks.difference(rare))
        words = self.words("".join([f"{chunk}\n" for chunk in plain]))
        words += [word for chunk in rare for word in (*self.rare_words(chunk), "\n")]
        ids = {token: int(i).to_bytes(4, "little") for token, i in self.rules["added"].items()} | {"\n": b""}
        new = list(set(words).difference(ids))
        ids.update(zip(new, self.merge([w.encode() for w in new]), strict=True))
        packed = list(map(ids.__getitem__, words))
        stops = np.cumsum(np.fromiter(map(len, packed), dtype=np.int64, count=len(packed)))
        stops = stops[[i for i, word in enumerate(words) if word == "\n"]].tolist()
        joined = b"".join(packed)
        self.cache.update(zip(plain + rare, [joined[a:b] for a, b in zip([0, *stops], stops, strict=False)], strict=True))

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Token ids of each text, as little-endian 32-bit integers."""
        begin = 0
        while begin < len(texts):
            split, chars, new = [], 0, set()
            if len(self.cache) > CACHE_CHUNKS:
                self.cache.clear()
            while begin < len(texts) and chars < SLICE_CHARS:
                text = texts[begin] or ""
                chunks = regex.split(r"\s+", text) if NOT_SPACE.search(text) else text.split()
                new |= set(chunks).difference(self.cache)
                split.append(chunks)
                chars += len(text)
                begin += 1
            self.learn(new)
            for chunks in split:
                yield b"".join(map(self.cache.__getitem__, chunks))

    def decode(self, ids: bytes) -> str:
        """The tokens' text as the vocabulary spells it, joined by spaces."""
        return " ".join(map(self.rules["names"].__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def encode_documents(docs: DataFrame, vocabulary: str | None = None, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Token ids of every text of ``docs``, and the text that they decode to.

    ``vocabulary`` is the path of a word vocabulary in JSON, by default ``word_bpe_49k.json`` in the folder
    that ``TOKENIZER_DIR`` names; the Spark driver reads it and ships it to the tasks.  Returns ``key``,
    ``token_ids`` (binary, little-endian unsigned 32-bit integers) and ``decoded``.  A null text counts as
    empty and gives no tokens.  Repeated rows give repeated results; other columns are not read.
    """
    bpe = WordBpe(read_text(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
    rows = docs.select(F.col(key), F.col(text).cast("string").alias("_text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                ids = list(bpe.encode(part.column(1).to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.binary()), pa.array(map(bpe.decode, ids), pa.string())],
                    names=[key, "token_ids", "decoded"],
                )

    kind = rows.schema[key].dataType.simpleString()
    return rows.mapInArrow(encode, f"`{key}` {kind}, token_ids binary, decoded string")


def slices(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    """A batch in parts of few rows, so that only their results are in memory at once."""
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)
