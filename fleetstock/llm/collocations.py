"""Phrases of two to four words that belong together, the best of each language.

A phrase is cut in two at its weakest place, and scores by how often it occurs against how often its parts do.  No
phrase scores more than its beginning allows: it is no more frequent than that, while the parts of the beginning stay
as frequent as they are.  ``collocations`` therefore grows phrases best first.  It counts the longer phrases around
those whose bound reaches the last place of the ranking, ranks anew, and ends once no other phrase could reach it.

Each round counts in one pass over the texts.  Tasks count part by part and learn from a filter of fixed size which
phrases to extend.  The filter may let others pass; those are counted as fully, so it never changes a result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetstock.llm.batches import parts_by_size
from fleetstock.llm.storage import stored

LEAST_COUNT = 30
LONGEST = 4
BEST = 2000
# A phrase is dropped for a longer one that has this percentage of its occurrences.
ABSORBED = 80
# Score of a phrase whose words never occur apart.
SCALE = 1_000_000
# Rounds also extend what could reach this many times the ranking's length, as dropped phrases make room.
AHEAD = 2
UNKNOWN = "und"
FILTER_BITS = 1 << 24
# A phrase's bit is that of its words' checksums as digits to this base; phrases to extend are shifted by a number.
FACTOR = 1_000_003
FREQUENT, EXTENDED = 0, 7_654_321
# Signs that end a piece become line feeds, and tabs spaces.
SIGNS = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n" * 9 + b" ")


def phrase_filter(frequent: DataFrame, extended: DataFrame) -> np.ndarray:
    """Bits of all phrases of both tables (``lang`` and ``phrase``), each marked for its table: 2 MB, whatever their number."""
    codes = F.transform(F.split("phrase", " "), lambda word: F.crc32(F.encode(F.concat("lang", F.lit("\t"), word), "UTF-8")))
    code = F.aggregate(codes, F.lit(0).cast("bigint"), lambda done, next_word: (done * FACTOR + next_word) % FILTER_BITS)
    bits = frequent.select(((code + FREQUENT) % FILTER_BITS).alias("bit")).union(extended.select(((code + EXTENDED) % FILTER_BITS).alias("bit")))
    words = bits.groupBy(F.floor(F.col("bit") / 64).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits")).toArrow()
    table = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return table


class Part:
    """The words of some texts one after another, and the distinct phrases among them.

    A phrase is known by the place where it occurs first.
    """

    def __init__(self, langs: list[str], texts: list[bytes], bits: np.ndarray):
        self.bits = bits
        self.words: list[bytes] = []
        self.langs, owner = np.unique(np.array(langs, dtype=object), return_inverse=True)
        sizes = []
        for text in texts:
            before = len(self.words)
            for piece in text.lower().translate(SIGNS).split(b"\n"):
                self.words += piece.split()
                self.words.append(b"\n")
            sizes.append(len(self.words) - before)
        self.lang = np.repeat(owner, sizes)
        number, _ = pd.factorize(np.fromiter(self.words, dtype=object, count=len(self.words)))
        self.word = number * len(self.langs) + self.lang
        self.inside = number != number[-1]

    def distinct(self, places: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The number of the phrase at each place, and of each phrase its first place and count."""
        _, first, number, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
        return number, places[first], counts

    def spread(self, places: np.ndarray, number: np.ndarray, code: np.ndarray, mark: int) -> np.ndarray:
        """For every place of the part, whether a phrase starts there that may be in the filter under ``mark``."""
        bit = (code + mark) % FILTER_BITS
        at = np.zeros(len(self.words) + LONGEST, dtype=bool)
        at[places] = (self.bits[bit >> 6] >> (bit & 63) & 1).astype(bool)[number]
        return at

    def counts(self, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Size, first places and counts of words (``longest`` 1), of pairs (2), or of the phrases around extended ones (4)."""
        places = np.flatnonzero(self.inside)
        number, first, counts = self.distinct(places, self.word[places])
        if longest == 1:
            yield 1, first, counts
            return
        starts = [zlib.crc32(f"{lang}\t".encode()) for lang in self.langs]
        codes = (zlib.crc32(self.words[i], starts[lang]) for i, lang in zip(first.tolist(), self.lang[first].tolist(), strict=True))
        code = np.fromiter(codes, dtype=np.int64, count=len(first)) % FILTER_BITS
        known = self.spread(places, number, code, FREQUENT)
        word_code, names = np.zeros(len(known), dtype=np.int64), np.zeros(len(known), dtype=np.int64)
        word_code[places], names[places] = code[number], number
        places = np.flatnonzero(known[:-1] & known[1:])
        number, first, counts = self.distinct(places, names[places] * len(known) + names[places + 1])
        if longest == 2:
            yield 2, first, counts
            return
        code = (word_code[first] * FACTOR + word_code[first + 1]) % FILTER_BITS
        known, extended = (self.spread(places, number, code, mark) for mark in (FREQUENT, EXTENDED))
        names[places] = number
        # Three words are two pairs that overlap, four words two such triples.
        places = np.flatnonzero(known[:-1] & known[1:])
        number, first, counts = self.distinct(places, names[places] * len(known) + names[places + 1])
        wanted = extended[first] | extended[first + 1]
        yield 3, first[wanted], counts[wanted]
        code = ((word_code[first] * FACTOR + word_code[first + 1]) % FILTER_BITS * FACTOR + word_code[first + 2]) % FILTER_BITS
        extended = self.spread(places, number, code, EXTENDED)
        known = np.zeros(len(known), dtype=bool)
        known[places], names[places] = True, number
        places = np.flatnonzero(known[:-1] & known[1:] & (extended[:-1] | extended[1:]))
        yield 4, *self.distinct(places, names[places] * len(known) + names[places + 1])[1:]


def count_phrases(rows: DataFrame, longest: int, bits: np.ndarray) -> DataFrame:
    """``lang``, ``phrase`` and how often it occurs (``a``), of the phrases that ``Part.counts`` covers."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own in parts_by_size(batch, 1):
                part = Part(own.column(0).to_pylist(), own.column(1).cast(pa.binary()).to_pylist(), bits)
                for size, first, counts in part.counts(longest):
                    phrases = pa.array([b" ".join(part.words[i : i + size]) for i in first.tolist()], pa.binary())
                    columns = [pa.array(part.langs[part.lang[first]], pa.string()), phrases.cast(pa.string()), pa.array(counts, pa.int64())]
                    yield pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "a"])

    return rows.mapInArrow(count, "lang string, phrase string, a bigint").groupBy("lang", "phrase").agg(F.sum("a").alias("a"))


def _share(a: str, parts: str) -> Column:
    """``2 * SCALE * a / parts``, rounded down, in decimals as the product may pass 64 bits."""
    return F.expr(f"cast({2 * SCALE} as decimal(38, 0)) * {a} div cast({parts} as decimal(38, 0))")


def scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """``phrases`` with the ``score``, ``l`` and ``r`` of their weakest cut, and the ``bound`` of longer ones that begin alike.

    ``counts`` has the occurrences of all shorter phrases; a phrase with a part that it lacks gets no score.
    """
    words = F.split("phrase", " ")
    cuts = phrases.select("lang", "phrase", "a", words.alias("_words")).select("*", F.explode(F.sequence(F.lit(1), F.size("_words") - 1)).alias("k"))
    cuts = cuts.select(
        "lang", "phrase", "a", "k", F.array_join(F.slice("_words", F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice("_words", F.col("k") + 1, F.size("_words")), " ").alias("right"),
    )
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("a").alias(count)), ["lang", side], "left")
    weakest = F.min(F.struct(_share("a", "(l + r)").alias("score"), "k", "l", "r"))
    best = cuts.groupBy("lang", "phrase", "a").agg(
        F.when(F.count("r") == F.count("k"), weakest).alias("_cut"), F.least(F.min(_share("a", "(l + a)")), F.lit(SCALE)).alias("bound")
    )
    return best.select("lang", "phrase", "a", "_cut.score", "_cut.l", "_cut.r", "bound")


def without_absorbed(phrases: DataFrame) -> DataFrame:
    """``phrases`` but for those that mostly occur inside one that is a word longer.

    That covers all longer ones: whatever lies between a phrase and a longer one is at least as frequent as the longer.
    """
    words = F.split("phrase", " ")
    ends = F.array(F.slice(words, F.lit(1), F.size(words) - 1), F.slice(words, F.lit(2), F.size(words) - 1))
    inner = phrases.filter(F.size(words) > 2).select("lang", "a", F.explode(ends).alias("_inner"))
    inner = inner.groupBy("lang", F.array_join("_inner", " ").alias("phrase")).agg(F.max("a").alias("_longer"))
    absorbed = F.coalesce(F.expr(f"cast(100 as decimal(38, 0)) * _longer >= cast({ABSORBED} as decimal(38, 0)) * a"), F.lit(False))
    return phrases.join(inner, ["lang", "phrase"], "left").filter(~absorbed).drop("_longer")


def ranked(phrases: DataFrame, length: int) -> DataFrame:
    """The first ``length`` of each language by score, occurrences and text, with their ``rank``."""
    order = F.desc("score"), F.desc("a"), "phrase"
    # The first of each share of a language come before the first of the whole, so that no task sorts all its phrases.
    shares = phrases.filter("score is not null").withColumn("_share", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    for keys in (["lang", "_share"], ["lang"]):
        shares = shares.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).filter(F.col("rank") <= length)
    return shares.drop("_share")


def unsettled(phrases: DataFrame, extended: DataFrame, length: int) -> DataFrame:
    """Phrases still to be extended, as they or longer ones could be among the first ``length`` of their language.

    Includes those that could only be among the next ones, up to ``AHEAD`` times the length; they aren't ``urgent``.
    """
    last = [F.when(F.max("rank") >= n, F.min(F.when(F.col("rank") <= n, F.col("score")))) for n in (length, AHEAD * length)]
    last = ranked(without_absorbed(phrases), AHEAD * length).groupBy("lang").agg(last[0].alias("_last"), last[1].alias("_next"))
    words = F.split("phrase", " ")
    near = phrases.filter(F.size(words) < LONGEST).join(last, "lang", "left").filter(F.col("bound") >= F.coalesce("_next", F.lit(-1)))
    near = near.withColumn("urgent", F.col("bound") >= F.coalesce("_last", F.lit(-1)))
    # The score of four words needs the count of the last three, which extending the middle two gives.
    middle = near.filter(F.size(words) == 3).select("lang", F.array_join(F.slice(words, F.lit(2), F.lit(2)), " ").alias("phrase"), "urgent")
    wanted = near.select("lang", "phrase", "urgent").union(middle).groupBy("lang", "phrase").agg(F.max("urgent").alias("urgent"))
    return wanted.join(extended, ["lang", "phrase"], "left_anti")


def collocations(docs: DataFrame, best: int = BEST, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``best`` phrases of each language: ``lang``, ``rank`` from 1, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Words are parted by spaces and tabs and compare without regard to the case of A to Z; no phrase spans a line break
    or one of ``.,;:!?``.  A phrase of 2 to 4 words that occurs ``a`` times, 30 at least, scores
    ``2,000,000 * a / (l + r)`` (rounded down), where ``l`` and ``r`` count its two parts at the cut with the lowest
    score, ties to the shorter first part.  It is left out if a longer phrase has 80 % or more of its occurrences.
    Equal scores rank by ``a``, then by the phrase's bytes.  ``n`` counts the language's words.  A null text is empty, a
    null language is ``und``, and repeated rows count repeatedly; other columns are not read.
    """
    rows = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col(text).cast("string").alias("text")).filter("text is not null")
    every = stored(count_phrases(rows, 1, np.zeros(0, np.int64)), "words")
    words = every.filter(F.col("a") >= LEAST_COUNT)
    none = words.select("lang", "phrase").limit(0)
    pairs = stored(count_phrases(rows, 2, phrase_filter(words, none)).filter(F.col("a") >= LEAST_COUNT), "pairs")
    shorter = words.unionByName(pairs)
    scored_pairs = stored(scored(pairs, shorter), "scored-pairs")
    phrases, longer, extended = scored_pairs, pairs.limit(0), none
    while True:
        further = stored(unsettled(phrases, extended, best), "extended")
        if further.filter("urgent").isEmpty():
            break
        grown = count_phrases(rows, LONGEST, phrase_filter(shorter, further)).filter(F.col("a") >= LEAST_COUNT)
        # Counts are whole whenever they are taken, so a phrase counted again has the same.
        longer = stored(longer.unionByName(grown).distinct(), "longer")
        extended = extended.unionByName(further.select("lang", "phrase"))
        phrases = scored_pairs.unionByName(stored(scored(longer, shorter.unionByName(longer)), "scored"))
    total = every.groupBy("lang").agg(F.sum("a").alias("n"))
    first = ranked(without_absorbed(phrases), best).join(total, "lang")
    return first.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
