"""Near-duplicate texts: SuperMinHash signatures, banding, exact verification and grouping."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetstock.llm.batches import parts_by_size
from fleetstock.llm.bpe import slices
from fleetstock.llm.components import connected_components
from fleetstock.llm.membership import possible_members
from fleetstock.llm.storage import stored

WORDS = 5
# Least similarity of linked texts, in per cent.
SIMILARITY = 75
# Signature components, a power of two, and how many of them make a band.  Texts of similarity 0.75 share no
# band with a chance of 5 in a million.
COMPONENTS = 128
BAND = 4
# Members of a band that are compared with each other at once; larger bands are dealt to blocks anew each time.
BLOCK = 4096
# Estimated similarity, in matching components, below which texts are no candidates (4 standard errors below
# the threshold), and from which a link to the block's centre is taken as certain to hold.
POSSIBLE, CERTAIN = 77, 112
# Nearest neighbours to verify for each text that isn't certain to be linked to the centre.
NEIGHBOURS = 3
CACHE_WORDS = 500_000
RANK_BITS = np.uint64(40)
MIX = np.uint64(0x9E3779B97F4A7C15)
MIX_2 = np.uint64(0xBF58476D1CE4E5B9)


def scrambled(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(30)) * MIX_2
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def split_words(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return (text or b"").lower().split()


def shingles(text: bytes | None) -> set[tuple[bytes, ...]]:
    """Distinct runs of five words; a shorter text is one run, an empty one has none."""
    words = split_words(text)
    if len(words) < WORDS:
        return {tuple(words)} if words else set()
    return set(zip(*(words[i:] for i in range(WORDS)), strict=False))


class WordHashes(dict):
    """Hash of every word seen."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > CACHE_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_hashes(texts: list[list[bytes]], hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of up to 512 texts: the index of their text and a 55-bit hash, sorted by both."""
    lengths = np.array([len(words) for words in texts], dtype=np.int64)
    flat = np.fromiter(map(hashes.__getitem__, chain.from_iterable(texts)), dtype=np.uint64, count=lengths.sum())
    owner = np.repeat(np.arange(len(texts)), lengths)
    ends = np.cumsum(lengths)
    left = (ends[owner] - np.arange(len(flat))).astype(np.int64)
    short = lengths[owner] < WORDS
    mixed = np.zeros(len(flat), dtype=np.uint64)
    padded = np.concatenate([flat, np.zeros(WORDS, dtype=np.uint64)])
    for i in range(WORDS):
        mixed = mixed * MIX + np.where(left > i, padded[i : i + len(flat)], np.uint64(i + 1))
    # A shingle starts where five words are left, and at the first word of a shorter text.
    starts = np.where(short, left == lengths[owner], left >= WORDS)
    joined = owner[starts].astype(np.uint64) << np.uint64(55) | scrambled(mixed[starts]) >> np.uint64(9)
    joined = np.unique(joined)
    return (joined >> np.uint64(55)).astype(np.int64), joined & np.uint64((1 << 55) - 1)


def super_minhash(owner: np.ndarray, element: np.ndarray, n: int, components: int = COMPONENTS) -> np.ndarray:
    """Signatures of ``n`` sets, given every element's set and hash.

    Each element visits all components in an order of its own, and in step j offers the j-th a rank between j
    and j + 1; the least rank stays.  A set whose components all hold ranks below j + 1 is finished, as later
    steps can't lower them: large sets need one or two steps.
    """
    lowest = np.full(n * components, np.iinfo(np.uint64).max, dtype=np.uint64)
    seed = scrambled(element + MIX)
    first = (seed & np.uint64(components - 1)).astype(np.int64)
    stride = (seed >> np.uint64(20) & np.uint64(components - 1)).astype(np.int64) | 1
    for step in range(components):
        at = owner * components + (first + step * stride) % components
        rank = scrambled(seed + np.uint64(step * int(MIX) % 2**64)) >> np.uint64(64) - RANK_BITS | np.uint64(step) << RANK_BITS
        np.minimum.at(lowest, at, rank)
        open_ = lowest.reshape(n, components).max(axis=1) >> RANK_BITS > step
        keep = open_[owner]
        if not keep.any():
            break
        if not keep.all():
            owner, seed, first, stride = owner[keep], seed[keep], first[keep], stride[keep]
    return lowest.reshape(n, components)


def bands(signatures: np.ndarray) -> np.ndarray:
    """A hash for every band of every signature."""
    parts = signatures.reshape(len(signatures), -1, BAND)
    mixed = np.arange(parts.shape[1], dtype=np.uint64)[None, :] * MIX_2
    for i in range(BAND):
        mixed = scrambled(mixed + parts[:, :, i]) * MIX
    return mixed.view(np.int64)


def small_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of ids and texts in parts of bounded size, and of few enough texts for ``shingle_hashes``."""
    for batch in batches:
        for part in parts_by_size(batch, 1):
            yield from slices(part)


def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashes of each text's shingles, sorted, as 64-bit integers one after another."""
    hashes = WordHashes()
    for part in small_parts(batches):
        texts = [split_words(text) for text in part.column(1).cast(pa.binary()).to_pylist()]
        owner, element = shingle_hashes(texts, hashes)
        packed, stops = element.tobytes(), (8 * np.searchsorted(owner, np.arange(len(texts) + 1))).tolist()
        sets = pa.array([packed[a:b] for a, b in zip(stops, stops[1:], strict=False)], pa.binary())
        yield pa.RecordBatch.from_arrays([part.column(0), sets], names=["id", "hashes"])


def sign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for part in small_parts(batches):
        texts = [split_words(text) for text in part.column(1).cast(pa.binary()).to_pylist()]
        owner, element = shingle_hashes(texts, hashes)
        sizes = np.bincount(owner, minlength=len(texts))
        signatures = super_minhash(owner, element, len(texts))
        own = list(bands(signatures))
        yield pa.RecordBatch.from_arrays(
            [
                part.column(0),
                pa.array([xxhash.xxh3_128_digest(b" ".join(words)) for words in texts], pa.binary()),
                pa.array(sizes, pa.int64()),
                pa.array([bands_ if n else [] for bands_, n in zip(own, sizes, strict=True)], pa.list_(pa.int64())),
                pa.array([row.tobytes() for row in signatures.astype(np.uint8)], pa.binary()),
            ],
            names=["id", "content", "n_shingles", "bands", "sketch"],
        )


def likely_links(ids: np.ndarray, sketches: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of a block's members to verify first: a number in proportion to the members, which connects most.

    The member nearest to the most frequent value of each component is the centre; every member is paired with
    it, and with its nearest neighbours if it may be too far from it.
    """
    if len(ids) == 2:
        centre = 0
    else:
        common = [np.bincount(column, minlength=256).argmax() for column in sketches.T]
        centre = int((sketches == np.array(common, dtype=np.uint8)).sum(axis=1).argmax())
    near = (sketches == sketches[centre]).sum(axis=1)
    for i in np.flatnonzero(near >= POSSIBLE).tolist():
        if i != centre:
            yield i, centre
    if len(ids) == 2:
        return
    for i in np.flatnonzero(near < CERTAIN).tolist():
        match = (sketches == sketches[i]).sum(axis=1)
        match[[i, centre]] = 0
        best = np.argpartition(-match, min(NEIGHBOURS, len(match) - 1))[:NEIGHBOURS]
        for j in best[match[best] >= POSSIBLE].tolist():
            yield i, j


def pair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate pairs from rows sorted by band and block."""
    held: list[tuple[int, bytes]] = []
    group = None

    def pairs() -> pa.RecordBatch:
        ids = np.array([i for i, _ in held])
        sketches = np.frombuffer(b"".join(s for _, s in held), dtype=np.uint8).reshape(len(held), COMPONENTS)
        links = [(int(min(ids[i], ids[j])), int(max(ids[i], ids[j]))) for i, j in likely_links(ids, sketches)]
        links = list(dict.fromkeys(links))
        return pa.RecordBatch.from_arrays([pa.array([p[k] for p in links], pa.int64()) for k in (0, 1)], names=["a", "b"])

    for batch in batches:
        for band, block, own, sketch in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if (band, block) != group:
                if len(held) > 1:
                    yield pairs()
                held, group = [], (band, block)
            held.append((own, sketch))
    if len(held) > 1:
        yield pairs()


def joining_links(ids: np.ndarray, sketches: np.ndarray, groups: np.ndarray, parts: np.ndarray, sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that join different groups, as few as do; of two parts, only links across.

    Members whose signatures allow a link are compared by the hashes of all their shingles, until their groups have met.
    So there are fewer links than groups, however many pairs had to be compared.
    """
    names, group = np.unique(groups, return_inverse=True)
    rest = group != np.bincount(group, minlength=len(names)).argmax()
    for i in np.flatnonzero(rest).tolist():
        # Pairs among the smaller groups are seen from their first member, others from the one outside the largest.
        other = (group != group[i]) & (~rest | (np.arange(len(ids)) > i))
        if parts[0] != parts[-1]:
            other &= parts != parts[i]
        at = np.flatnonzero(other)
        for j in at[(sketches[at] == sketches[i]).sum(axis=1) >= POSSIBLE].tolist():
            if group[i] == group[j]:
                continue
            both = len(sets[i]) + len(sets[j])
            # Equal hashes stand next to each other once both sets are sorted together.
            merged = np.sort(np.concatenate([sets[i], sets[j]]), kind="stable")
            common = int((merged[1:] == merged[:-1]).sum())
            if 100 * common >= SIMILARITY * (both - common):
                yield i, j
                group[group == group[j]] = group[i]


def joining_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that join groups, from rows sorted by band, pair of parts and part."""
    held: list[tuple] = []
    key = None

    def links() -> pa.RecordBatch:
        ids, groups, parts = (np.array([row[i] for row in held]) for i in range(3))
        sketches = np.frombuffer(b"".join(row[3] for row in held), dtype=np.uint8).reshape(len(held), COMPONENTS)
        sets = [np.frombuffer(row[4], dtype=np.uint64) for row in held]
        found = np.array([(ids[i], ids[j]) for i, j in joining_links(ids, sketches, groups, parts, sets)], dtype=np.int64).reshape(-1, 2)
        found = np.sort(found, axis=1)
        return pa.RecordBatch.from_arrays([pa.array(found[:, k]) for k in (0, 1)], names=["a", "b"])

    for batch in batches:
        for band, low, high, *row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if (band, low, high) != key:
                if len(held) > 1:
                    yield links()
                held, key = [], (band, low, high)
            held.append(row)
    if len(held) > 1:
        yield links()


def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose full sets of shingles are similar enough."""
    last, own = None, set()
    for batch in batches:
        keep = []
        for a, left, right in zip(batch.column(0).to_pylist(), *(batch.column(i).cast(pa.binary()) for i in (2, 3)), strict=True):
            if a != last:
                last, own = a, shingles(left.as_py())
            other = shingles(right.as_py())
            common = len(own & other)
            keep.append(100 * common >= SIMILARITY * (len(own) + len(other) - common))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Group texts that share three quarters of their five-word runs, directly or through others.

    Words are parted by ASCII white space and compared with A-Z in lower case.  Texts with equal words are
    handled once.  Texts that share a band of their SuperMinHash signatures are candidates, verified on the full
    sets of shingles.  A first pass takes from each band a number of pairs in proportion to its members and
    follows the links to groups; a second one compares all pairs that may be linked and are in different groups, and
    keeps the links that join them.

    Returns ``key`` (an integer), ``n_shingles``, ``component_id`` (the smallest key of the group) and ``kept``
    (whether the row is that one).  A text that is null or has no word is alone in its group.  Rows that repeat
    a key with the same words repeat its result.  Rows with a null key are left out; other columns are not read.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text")).filter("id is not null")
    signed = stored(
        rows.mapInArrow(sign_batches, "id long, content binary, n_shingles long, bands array<long>, sketch binary"), "signatures"
    )
    worded = signed.filter("n_shingles > 0")
    texts = stored(
        worded.groupBy("content").agg(F.min(F.struct("id", "bands", "sketch")).alias("first")).select("content", "first.*"), "texts"
    )

    members = Window.partitionBy("band")
    banded = texts.select(F.explode("bands").alias("band"), "id").withColumn("n", F.count(F.lit(1)).over(members)).filter("n > 1")
    banded = stored(banded, "shared-bands")
    sketches = texts.select("id", "sketch")
    blocked = banded.select("band", F.pmod(F.xxhash64("band", "id"), F.ceil(F.col("n") / BLOCK)).alias("block"), "id").join(sketches, "id")
    candidates = (
        blocked.select("band", "block", "id", "sketch")
        .repartition("band", "block").sortWithinPartitions("band", "block")
        .mapInArrow(pair_batches, "a long, b long").distinct()
    )
    candidates = stored(candidates, "candidates")

    def texts_of(involved: DataFrame) -> DataFrame:
        return possible_members(rows, involved, "id").filter("possible").select("id", "text").dropDuplicates(["id"])

    def verified(pairs: DataFrame) -> DataFrame:
        wording = stored(texts_of(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()), "candidate-texts")
        compared = (
            pairs.join(wording.select(F.col("id").alias("b"), F.col("text").alias("right")), "b")
            .join(wording.select(F.col("id").alias("a"), F.col("text").alias("left")), "a")
            .select("a", "b", "left", "right")
        )
        return stored(compared.mapInArrow(verify_batches, "a long, b long"), "verified")

    links = verified(candidates)
    groups = connected_components(links)

    # Bands of two were compared in full; in others, members of different groups may still be linked.
    grouped = banded.filter("n > 2").join(groups, F.col("id") == F.col("node"), "left").select("band", "id", "n", F.coalesce("component", "id").alias("group"))
    mixed = grouped.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low < high").select("band")
    parted = stored(
        grouped.join(mixed, "band", "left_semi").withColumn("parts", F.ceil(F.col("n") / BLOCK))
        .withColumn("part", F.pmod(F.xxhash64("band", "id"), "parts")), "mixed-bands",
    )
    sets = stored(texts_of(parted.select("id").distinct()).mapInArrow(hash_batches, "id long, hashes binary"), "shingle-hashes")
    dealt = (
        parted.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).join(sketches, "id").join(sets, "id")
        .select("band", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "id", "group", "part", "sketch", "hashes")
    )
    joining = (
        dealt.repartition("band", "low", "high").sortWithinPartitions("band", "low", "high", "part")
        .mapInArrow(joining_batches, "a long, b long").distinct()
    )
    joining = stored(joining, "joining-links")
    if not joining.isEmpty():
        groups = connected_components(links.union(verified(joining)))
    labelled = stored(
        texts.join(groups, F.col("id") == F.col("node"), "left").select("content", F.coalesce("component", "id").alias("component_id")),
        "text-groups",
    )
    found = worded.select("id", "content", "n_shingles").join(labelled, "content").select("id", "n_shingles", "component_id")
    alone = signed.filter("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    return found.unionByName(alone).select(
        F.col("id").alias(key), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )
