"""Languages of texts, word by word: letter statistics, narrowed by script, joined to spans."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstock.llm.batches import parts_by_size

# About so many labelled documents are read to learn the languages, chosen by hash of their key.
TRAINING_ROWS = 20_000
# Triples of letters are counted in so many buckets for each language.
BUCKETS = 1 << 16
SMOOTHING = 0.1
# What a change of language costs, in natural-log units; most words tell languages apart by 2 to 6.
SWITCH = 15.0
# Score of a letter for a language that doesn't use its script while another does: below any that such a one gives.
EXCLUDED = -100.0
# How much worse than chance a letter is that no language uses.
STRANGE = 1.0
# A language is a candidate for a script if it has this share of its training letters in it.
SCRIPT_SHARE = 0.001
# First code point of each range of scripts: Latin, Greek, Cyrillic, Armenian, Hebrew, Arabic, Indic and
# South-East Asian, Georgian, other, Latin and Greek additions, other, Japanese and Chinese, Korean, other.
SCRIPT_STARTS = np.array([0x0, 0x370, 0x400, 0x530, 0x590, 0x600, 0x900, 0x10A0, 0x1100, 0x1E00, 0x2000, 0x3040, 0xAC00, 0xD7B0])
NONE = "und"
CACHE_WORDS = 500_000
# Words times languages whose best paths are followed together.
PATH_CELLS = 4_000_000
LETTERS = np.zeros(0x110000, dtype=np.int8)


def letter_triples(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every letter in ``words``: its word's index, the bucket of the triple around it, and its script."""
    codes = np.frombuffer(("\n" + "\n".join(words).lower() + "\n").encode("utf-32-le", "replace"), dtype=np.uint32)
    seen = np.unique(codes)
    # 1 for letters, 2 for other signs.
    LETTERS[seen] = [1 if chr(c).isalpha() else 2 for c in seen]
    letter = LETTERS[codes] == 1
    owner = np.cumsum(codes == 10) - 1
    plain = np.where(letter, codes, 0).astype(np.uint64)
    mixed = plain[:-2] * np.uint64(0x9E3779B1) + plain[1:-1] * np.uint64(0x85EBCA77) + plain[2:] * np.uint64(0xC2B2AE3D)
    bucket = (mixed * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).astype(np.int64)
    at = np.flatnonzero(letter[1:-1])
    return owner[at + 1], bucket[at], np.searchsorted(SCRIPT_STARTS, codes[at + 1], side="right") - 1


@dataclass
class LanguageModel:
    """Languages in order, and each one's log-probability of every bucket and use of every script."""

    languages: list[str]
    weights: np.ndarray
    scripts: np.ndarray
    cache: dict[str, int] = field(init=False)
    scores: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.forget()

    def forget(self) -> None:
        self.cache, self.scores = {}, np.zeros((0, len(self.languages) + 1), dtype=np.float32)

    def learn(self, words: list[str]) -> None:
        """Score new words; a word's row holds its score for each language and last its number of letters."""
        owner, bucket, script = letter_triples(words)
        rows = np.zeros((len(words), len(self.languages) + 1), dtype=np.float32)
        others = np.where(self.scripts.any(axis=1), EXCLUDED, np.log(1 / BUCKETS) - STRANGE)[script]
        for i in range(len(self.languages)):
            score = np.where(self.scripts[script, i], self.weights[bucket, i], others)
            rows[:, i] = np.bincount(owner, score, minlength=len(words))
        rows[:, -1] = np.bincount(owner, minlength=len(words))
        self.cache.update(zip(words, range(len(self.scores), len(self.scores) + len(words)), strict=True))
        self.scores = np.concatenate([self.scores, rows])

    def label(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The language of every word on each text's best path and the words' letters, texts one after another; the paths' scores."""
        lengths = np.array([len(words) for words in texts])
        starts = np.cumsum(lengths) - lengths
        index = np.fromiter((i for words in texts for i in map(self.cache.__getitem__, words)), dtype=np.int64, count=lengths.sum())
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        n = len(self.languages)
        # Step t handles the t-th word of every text that has one, all texts at once.
        active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), side="left")
        best = np.zeros((len(texts), n), dtype=np.float32)
        top = np.zeros(len(index), dtype=np.int16)
        moved = np.zeros((len(index), n), dtype=bool)
        for t, k in enumerate(active):
            at = starts[:k] + t
            now = best[:k]
            leader = now.argmax(axis=1)
            jump = now[np.arange(k), leader][:, None] - SWITCH
            top[at], moved[at] = leader, jump > now
            best[:k] = np.maximum(now, jump) + self.scores[index[at], :n]
        state = best.argmax(axis=1)
        reached = np.zeros(len(texts))
        reached[order] = best.max(axis=1)
        path = np.zeros(len(index), dtype=np.int16)
        for t in range(len(active) - 1, -1, -1):
            k = active[t]
            at = starts[:k] + t
            now = state[:k]
            path[at] = now
            state[:k] = np.where(moved[at, now], top[at], now)
        return path, self.scores[index, n], reached

    def predict(self, texts: list[str | None]) -> Iterator[tuple[str, float, list[dict], float]]:
        """Each text's main language, its share of the letters, the spans of words in one language, and the fit."""
        begin = 0
        while begin < len(texts):
            if len(self.cache) > CACHE_WORDS:
                self.forget()
            batch: list[list[str]] = []
            cells, new = 0, set()
            while begin < len(texts) and cells < PATH_CELLS:
                words = (texts[begin] or "").split()
                new |= set(words).difference(self.cache)
                cells += len(words) * len(self.languages)
                batch.append(words)
                begin += 1
            if new:
                self.learn(list(new))
            path, letters, reached = self.label(batch)
            stop = 0
            for words, score in zip(batch, reached.tolist(), strict=True):
                start, stop = stop, stop + len(words)
                total = float(letters[start:stop].sum())
                yield *self.summary(path[start:stop], letters[start:stop]), score / total + float(np.log(BUCKETS)) if total else 0.0

    def summary(self, path: np.ndarray, letters: np.ndarray) -> tuple[str, float, list[dict]]:
        total = float(letters.sum())
        if not total:
            return NONE, 0.0, []
        share = np.bincount(path, letters, minlength=len(self.languages))
        edges = [0, *(np.flatnonzero(np.diff(path)) + 1).tolist(), len(path)]
        spans = [{"lang": self.languages[path[a]], "first": a, "last": b - 1} for a, b in zip(edges, edges[1:], strict=False)]
        main = int(share.argmax())
        return self.languages[main], float(share[main]) / total, spans


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id") -> LanguageModel:
    """Count letter triples of about ``TRAINING_ROWS`` labelled documents.

    Rows without text or label are left out.  The driver receives ``BUCKETS`` counts for each language at most.
    """
    rows = labelled.select(F.col(key).alias("key"), F.col(lang).cast("string").alias("lang"), F.col(text).cast("string").alias("text"))
    rows = rows.filter("lang is not null and text is not null")
    share = min(1.0, TRAINING_ROWS / max(1, rows.count()))
    chosen = rows.filter(F.pmod(F.xxhash64(F.lit("train"), "key"), F.lit(1 << 30)) < share * (1 << 30)).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, value in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                _, bucket, script = letter_triples([value.replace("\n", " ")])
                own = counts.setdefault(name, np.zeros(BUCKETS + len(SCRIPT_STARTS), dtype=np.int64))
                own += np.bincount(np.concatenate([bucket, BUCKETS + script]), minlength=len(own))
        for name, own in counts.items():
            at = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(own[at])], names=["lang", "bucket", "n"])

    counted = chosen.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(counted["lang"].to_pylist()))
    table = np.zeros((BUCKETS + len(SCRIPT_STARTS), len(languages)))
    place = {name: i for i, name in enumerate(languages)}
    table[counted["bucket"].to_numpy(), [place[name] for name in counted["lang"].to_pylist()]] = counted["n"].to_numpy()
    triples, scripts = table[:BUCKETS] + SMOOTHING, table[BUCKETS:]
    return LanguageModel(languages, np.log(triples / triples.sum(axis=0)).astype(np.float32), scripts >= SCRIPT_SHARE * scripts.sum(axis=0).clip(1))


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``lang_pred``, ``score`` (the share of letters in that language), ``spans`` and ``fit`` of every text.

    A text's words, parted by white space, are scored for each language that uses their script; the best path
    through the scores, on which every change of language costs ``SWITCH``, labels spans of words from 0.  The
    language with most letters is the text's, of equal ones the first by name.  A text that is null or has no letter
    gets ``und``, score 0 and no spans, as does every text if the model has no languages.  ``fit`` is how much likelier
    each letter is, on average and in natural-log units, in the languages found than by chance; a text below 0 fits
    none.  Letters of a script that no language uses are equally unlikely in all, so a text of such letters is always
    below 0.  Repeated rows give repeated results; other columns are not read.
    """
    rows = docs.select(F.col(key), F.col(text).cast("string").alias("_text"))
    span = pa.struct([("lang", pa.string()), ("first", pa.int64()), ("last", pa.int64())])

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts_by_size(batch, 1):
                texts = part.column(1).to_pylist()
                found = list(model.predict(texts)) if model.languages else [(NONE, 0.0, [], 0.0)] * len(texts)
                columns = [pa.array([row[i] for row in found], kind) for i, kind in enumerate((pa.string(), pa.float64(), pa.list_(span), pa.float64()))]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=[key, "lang_pred", "score", "spans", "fit"])

    kind = rows.schema[key].dataType.simpleString()
    return rows.mapInArrow(identify, f"`{key}` {kind}, lang_pred string, score double, spans array<struct<lang:string,first:bigint,last:bigint>>, fit double")
