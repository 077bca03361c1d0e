"""Lines that repeat across documents, with small differences: SimHash blocks, edit distance, groups."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetstock.llm.bpe import slices
from fleetstock.llm.components import connected_components
from fleetstock.llm.membership import possible_members
from fleetstock.llm.near_duplicates import MIX, scrambled
from fleetstock.llm.storage import stored

# Least share of characters that linked lines have in common, by edit distance.
SIMILARITY = 0.9
# Shorter lines can't differ by a tenth: they are equal or not.
FUZZY_CHARS = 10
# A line's SimHash is cut into blocks.  Lines that differ in fewer bits than there are blocks share one for certain;
# the more bits differ beyond that, the more pairs are missed.
BLOCKS, BLOCK_BITS = 12, 18
# A sketch, 128 bits over longer runs, goes along with each block.  Lines that merely use the same frequent words share
# few such runs; linked lines differ in at most so many bits of it.
SKETCH_BYTES, SKETCH_BITS, DISTANCE = 8, 128, 40
# Bytes in a run, whose counts a SimHash summarises, and how many counters the runs of a line share.
RUN_BYTES, COUNTERS = 4, 512
# Counters for the runs of two lines whose edit distance is to be taken.
PAIR_COUNTERS = 4096
# Pairs whose edits are followed together, and characters compared at once.
PAIRS, WINDOW = 4096, 16
SIGNS = bytes(range(33, 48)) + bytes(range(58, 65)) + bytes(range(91, 97)) + bytes(range(123, 127))
DIGITS_ALIKE = bytes(48 if 48 <= b <= 57 else b for b in range(256))
# Texts for each task that takes edit distances, where there are more than tasks for all cores hold.
TEXTS = 20_000
# Lines signed at once.
BATCH = 512
# A line's hashes, the blocks and then the sketch, as whole numbers of 64 bits.
HASHES = ["h0", "h1", "h2", "h3", "h4", "h5"]
# Blocks travel packed by their place and first bits; the other bits are put before the line's length.
PACKED_BITS, LENGTH_BITS = 8, 32 - BLOCK_BITS + 8
PACKED = np.dtype([("order", "<u4"), ("low", "<u4"), ("high", "<u2"), ("sketch", "<u8", 2)])
# Lines packed, and packed blocks compared, at once.
LINES, ROWS = 1 << 17, 1 << 19


def plain_lines(text: bytes | None) -> list[str]:
    """Lines with A-Z in lower case, digits alike, ASCII punctuation removed and single spaces.

    A line of nothing but digits and signs keeps them, as they are all it says.
    """
    raw = (text or b"").lower()
    plain = raw.translate(DIGITS_ALIKE, SIGNS).split(b"\n")
    return [
        b" ".join((words if words.strip(b"0 \t\r\v\f") else line).split()).decode("utf-8", "replace")
        for line, words in zip(raw.split(b"\n"), plain, strict=True)
    ]


@cache
def directions(bits: int) -> np.ndarray:
    """For each counter and bit, 1 or -1; every bit has as many of both, so that it doesn't depend on the length."""
    order = scrambled(np.arange(1, COUNTERS * bits + 1, dtype=np.uint64) * MIX).reshape(COUNTERS, -1).argsort(axis=0)
    return np.where(order % 2, 1, -1).astype(np.float32)


def simhashes(texts: list[bytes]) -> np.ndarray:
    """The bits of every text's SimHash and sketch, one row each: on which side of random planes its counts of runs lie."""
    found = [np.empty((0, BLOCKS * BLOCK_BITS + SKETCH_BITS), dtype=bool)]
    for at in range(0, len(texts), BATCH):
        part = [b"\n" + text + b"\n" for text in texts[at : at + BATCH]]
        lengths = np.array([len(text) for text in part])
        codes = np.frombuffer(b"".join(part) + bytes(SKETCH_BYTES), dtype=np.uint8).astype(np.uint32)
        ends, own = np.cumsum(lengths), np.repeat(np.arange(len(part)) * COUNTERS, lengths)
        runs, hashes = np.zeros(lengths.sum(), dtype=np.uint32), []
        for i in range(SKETCH_BYTES):
            runs = runs * np.uint32(0x01000193) + codes[i : i + len(runs)] if i >= RUN_BYTES else runs << np.uint32(8) | codes[i : i + len(runs)]
            if i + 1 in (RUN_BYTES, SKETCH_BYTES):
                counter = (runs * np.uint32(0x9E3779B1) >> np.uint32(23)) + own
                # The last places of a text begin no whole run.
                for j in range(1, i + 1):
                    counter[ends - j] = len(part) * COUNTERS
                counts = np.bincount(counter, minlength=len(part) * COUNTERS + 1)[:-1].reshape(-1, COUNTERS)
                hashes.append(counts.astype(np.float32) @ directions(SKETCH_BITS if hashes else BLOCKS * BLOCK_BITS) > 0)
        found.append(np.concatenate(hashes, axis=1))
    return np.concatenate(found)


def read_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every line that isn't blank; hashes and text only of lines that may be nearly equal, once for each part of a batch."""
    for batch in batches:
        for part in slices(batch):
            found = [
                (doc, number, line)
                for doc, text in zip(part.column(0).to_pylist(), part.column(1).cast(pa.binary()).to_pylist(), strict=True)
                for number, line in enumerate(plain_lines(text))
                if line and not line.isspace()
            ]
            if found:
                docs, numbers, texts = zip(*found, strict=True)
                firsts = {text: i for i, text in reversed(list(enumerate(texts))) if len(text) >= FUZZY_CHARS}
                bits = np.packbits(simhashes([text.encode() for text in firsts]), axis=1)
                hashes = np.zeros((len(firsts), 8 * len(HASHES)), dtype=np.uint8)
                hashes[:, : bits.shape[1]] = bits
                place = np.full(len(texts), -1)
                place[list(firsts.values())] = np.arange(len(firsts))
                place = pa.array(place, mask=place < 0)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(docs, pa.int64()), pa.array(numbers, pa.int64()),
                        pa.array(map(xxhash.xxh3_128_digest, texts), pa.binary()),
                        pa.array([len(text) for text in texts], pa.int64()),
                        *(pa.array(np.ascontiguousarray(column)).take(place) for column in hashes.view(np.int64).T),
                        pa.array(list(firsts), pa.string()).take(place),
                    ],
                    names=["id", "line", "content", "length", *HASHES, "text"],
                )


def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The blocks of many lines, packed by place and first bits, so that few rows are shuffled."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(x.num_rows for x in held) >= LINES:
            yield packed(pa.Table.from_batches(held))
            held = []
    if any(x.num_rows for x in held):
        yield packed(pa.Table.from_batches(held))


def packed(lines: pa.Table) -> pa.RecordBatch:
    hashes = np.stack([lines[name].to_numpy() for name in HASHES], axis=1).view(np.uint8)
    size = BLOCKS * BLOCK_BITS // 8
    bits = np.unpackbits(hashes[:, :size], axis=1).reshape(-1, BLOCKS, BLOCK_BITS).astype(np.float32)
    values = (bits @ (1 << np.arange(BLOCK_BITS)[::-1]).astype(np.float32)).astype(np.int64)
    rows = np.zeros(values.shape, dtype=PACKED)
    short = lines["short"].to_numpy()[:, None]
    rest = BLOCK_BITS - PACKED_BITS
    rows["order"] = (values & (1 << rest) - 1) << LENGTH_BITS | np.minimum(lines["length"].to_numpy(), (1 << LENGTH_BITS) - 1)[:, None]
    rows["low"], rows["high"] = short & 0xFFFFFFFF, short >> 32
    rows["sketch"] = np.ascontiguousarray(hashes[:, size : size + SKETCH_BITS // 8]).view(np.uint64)[:, None]
    pack = (np.arange(BLOCKS) << PACKED_BITS | values >> rest).ravel()
    by_pack = np.argsort(pack, kind="stable")
    packs, starts = np.unique(pack[by_pack], return_index=True)
    data = pa.py_buffer(rows.ravel()[by_pack].tobytes())
    offsets = pa.py_buffer((np.append(starts, len(pack)) * PACKED.itemsize).astype(np.int32).tobytes())
    return pa.RecordBatch.from_arrays([pa.array(packs), pa.Array.from_buffers(pa.binary(), len(packs), [None, offsets, data])], names=["pack", "rows"])


def compare_packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate pairs from packs in order; those of one number are compared together."""
    held, size, last = [], 0, None
    for batch in batches:
        for pack, rows in zip(batch["pack"].to_pylist(), batch["rows"].to_pylist(), strict=True):
            if pack != last and size >= ROWS:
                yield unpacked(held)
                held, size = [], 0
            held.append((pack, rows))
            size, last = size + len(rows) // PACKED.itemsize, pack
    if held:
        yield unpacked(held)


def unpacked(packs: list[tuple[int, bytes]]) -> pa.RecordBatch:
    rows = np.frombuffer(b"".join(rows for _, rows in packs), dtype=PACKED)
    key = np.repeat([pack for pack, _ in packs], [len(rows) // PACKED.itemsize for _, rows in packs]) << 32 | rows["order"]
    short = rows["high"].astype(np.int64) << 32 | rows["low"]
    # Lines of one length have other neighbours in each block.
    order = np.lexsort((scrambled((short ^ key << 20).view(np.uint64)), key))
    key, short = key[order], short[order]
    return paired(key >> LENGTH_BITS, key & (1 << LENGTH_BITS) - 1, rows["sketch"][order], short)


def close_pairs(keys: np.ndarray, lengths: np.ndarray, prints: np.ndarray, groups: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows, sorted by key and length, that share a key and may be linked; and rows of pairs left out.

    Without ``groups``, each row gives a pair with the closest of the rows after it and of those before it.  That
    keeps the pairs in proportion to the rows, and rows that are all close hang together.  With them, all close pairs
    of different groups are found.
    """
    pairs, left = [np.empty((0, 2), dtype=np.int64)], np.zeros(len(keys), dtype=bool)
    # How many rows each row is from its closest one, after it and before it, and in how many bits they differ.
    (after, before), least = np.zeros((2, len(keys)), dtype=np.int64), np.full((2, len(keys)), DISTANCE + 1)
    seeking, step = np.arange(len(keys)), 1
    while len(seeking):
        seeking = seeking[: np.searchsorted(seeking, len(keys) - step)]
        longer = lengths[seeking + step]
        seeking = seeking[(keys[seeking] == keys[seeking + step]) & (longer - lengths[seeking] <= (longer * (1 - SIMILARITY) + 1e-6).astype(np.int64))]
        apart = np.bitwise_count(prints[seeking] ^ prints[seeking + step]).sum(axis=1, dtype=np.int64)
        close, apart = seeking[apart <= DISTANCE], apart[apart <= DISTANCE]
        if groups is not None:
            close = close[groups[close] != groups[close + step]]
            pairs.append(np.stack([close, close + step], axis=1))
        else:
            out = close[after[close] > 0]
            left[out] = left[out + step] = left[out + after[out]] = True
            for steps, bits, rows in ((after, least[0], close), (before, least[1], close + step)):
                closer = apart < bits[rows]
                steps[rows[closer]], bits[rows[closer]] = step, apart[closer]
        step += 1
    first, second = np.flatnonzero(after), np.flatnonzero(before)
    pairs += [np.stack([first, first + after[first]], axis=1), np.stack([second - before[second], second], axis=1)]
    return np.concatenate(pairs), np.flatnonzero(left)


def compare_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate pairs from rows sorted by key and length; a key's rows may cross batches."""
    rest: list[pa.RecordBatch] = []

    def found() -> pa.RecordBatch:
        rows = pa.Table.from_batches(rest)
        return paired(*(rows[name].to_numpy() for name in ("key", "length")), np.stack([rows[name].to_numpy() for name in ("sketch", "more")], axis=1).view(np.uint64), *(rows[name].to_numpy() for name in ("short", "group")))

    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch["key"].to_numpy()
        start = int(np.searchsorted(keys, keys[-1]))
        if start or (rest and rest[-1]["key"][-1].as_py() != keys[0]):
            # What is held ends in this batch, unless the batch only begins its last key.
            rest.append(batch.slice(0, start))
            yield found()
            rest = []
        rest.append(batch.slice(start))
    if rest:
        yield found()


def paired(keys: np.ndarray, lengths: np.ndarray, prints: np.ndarray, short: np.ndarray, groups: np.ndarray | None = None) -> pa.RecordBatch:
    """Pairs ``a`` and ``b``, then the rows of pairs left out."""
    pairs, left = close_pairs(keys, lengths, prints, groups)
    found = np.unique(np.sort(short[pairs], axis=1), axis=0)
    none, empty = pa.nulls(len(left), pa.int64()), pa.nulls(len(found), pa.int64())
    columns = [pa.concat_arrays([pa.array(found[:, i]), none]) for i in (0, 1)]
    columns += [pa.concat_arrays([empty, pa.array(column[left].astype(np.int64))]) for column in (keys, lengths, *prints.view(np.int64).T, short)]
    return pa.RecordBatch.from_arrays(columns, names=["a", "b", "key", "length", "sketch", "more", "short"])


def run_counts(texts: list[str]) -> np.ndarray:
    """How often runs of three characters, the last ones padded, fall on each of ``PAIR_COUNTERS`` counters, one row a text."""
    lengths = np.array([len(text) + 2 for text in texts])
    codes = np.frombuffer("".join(f"{text}\n\n" for text in texts).encode("utf-32-le"), dtype=np.uint32)
    runs = ((codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1]) * np.uint32(0x85EBCA6B) + codes[2:]) * np.uint32(0xC2B2AE35)
    counter = (runs >> np.uint32(16)).astype(np.int64) % PAIR_COUNTERS + np.repeat(np.arange(len(texts)) * PAIR_COUNTERS, lengths)[:-2]
    ends = np.cumsum(lengths)[:-1]
    return np.bincount(np.delete(counter, np.concatenate([ends - 1, ends - 2])), minlength=len(texts) * PAIR_COUNTERS).reshape(len(texts), -1)


def laid_out(texts: list[str], end: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows over the characters of all texts, each followed by ``end``; where texts start, and their lengths."""
    lengths = np.array([len(text) for text in texts])
    codes = np.frombuffer("".join(text + end * WINDOW for text in texts).encode("utf-32-le"), dtype=np.uint32)
    return sliding_window_view(codes, WINDOW), np.cumsum(lengths + WINDOW) - lengths - WINDOW, lengths


def within_edits(left: list[str], right: list[str], allowed: np.ndarray) -> np.ndarray:
    """Whether each pair's edit distance is at most ``allowed``; the texts hold no line ends.

    With each further edit, every diagonal of the two texts' table is followed as far as they agree.  So the
    time depends on the edits, not on the texts' lengths.
    """
    (a, a_start, n), (b, b_start, m) = laid_out(left, "\n"), laid_out(right, "\r")
    most, never = int(allowed.max()), -(1 << 40)
    diagonals = np.arange(-most - 1, most + 2)
    reached = np.full((len(left), len(diagonals)), never)
    found, rows = np.zeros(len(left), dtype=bool), np.flatnonzero(abs(n - m) <= allowed)
    reached = reached[rows]
    for edits in range(most + 1):
        low, high = most + 1 - edits, most + 2 + edits
        diagonal = diagonals[low:high]
        if edits:
            at = np.maximum(np.maximum(reached[:, low:high], reached[:, low + 1 : high + 1]) + 1, reached[:, low - 1 : high - 1])
        else:
            at = np.zeros((len(rows), 1), dtype=np.int64)
        at = np.minimum(at, np.minimum(n[rows, None], m[rows, None] - diagonal))
        # Diagonals too far from the texts' ends can't get there with the edits that remain.
        row, column = np.nonzero((abs(diagonal - (m - n)[rows, None]) <= (allowed[rows] - edits)[:, None]) & (at >= 0))
        start = at[row, column]
        one, two = a_start[rows[row]] + start, b_start[rows[row]] + start + diagonal[column]
        same, going = np.zeros(len(row), dtype=np.int64), np.flatnonzero(a[one, 0] == b[two, 0])
        while len(going):
            differ = a[one[going] + same[going]] != b[two[going] + same[going]]
            ends = differ.any(axis=1)
            same[going] += np.where(ends, differ.argmax(axis=1), WINDOW)
            going = going[~ends]
        reached[:, low:high] = never
        reached[row, column + low] = start + same
        done = reached[np.arange(len(rows)), (m - n)[rows] + most + 1] >= n[rows]
        found[rows[done]] = True
        going = ~done & (allowed[rows] > edits)
        if not going.all():
            rows, reached = rows[going], reached[going]
        if not len(rows):
            break
    return found


def linked_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contents of the pairs whose edit distance is at most a tenth of the longer text."""
    for batch in batches:
        for part in slices(batch, rows=PAIRS):
            left, right = (np.array(part[name].to_pylist(), dtype=object) for name in ("left_text", "right_text"))
            edits = np.array([int(max(len(a), len(b)) * (1 - SIMILARITY) + 1e-6) for a, b in zip(left, right, strict=True)], dtype=np.int64)
            # Each edit removes and adds three runs at most.
            possible = np.concatenate([
                np.abs(run_counts(left[at : at + BATCH]) - run_counts(right[at : at + BATCH])).sum(axis=1) <= 6 * edits[at : at + BATCH]
                for at in range(0, len(left), BATCH)
            ])
            # Texts that allow about as many edits are followed together.
            size = np.where(possible, np.frexp(edits)[1], -1)
            for own in np.unique(size[possible]):
                rows = np.flatnonzero(size == own)
                rows = rows[within_edits(left[rows].tolist(), right[rows].tolist(), edits[rows])]
                yield pa.RecordBatch.from_arrays([part["a"].take(pa.array(rows)), part["b"].take(pa.array(rows))], names=["a", "b"])


def repeated_lines(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Find lines that repeat in or across documents, word for word or nearly, and keep the first of each group.

    All lines that aren't blank are compared without case, punctuation and the value of digits, and those of
    digits and signs alone as they stand.  Different lines whose SimHashes share a block and are close are
    candidates; linked are those whose edit distance is at most a tenth of the longer one.  Of lines with one edited word,
    more than nine in ten are found; of those that differ by a whole tenth, few share a block.  A first pass compares each line with its closest ones in each block, a second one all candidates that the
    links of the first left in different groups.  Of each connected group the occurrence with the smallest key,
    then the first line, stays.

    Returns ``key`` (an integer), ``n_lines`` and ``repeated``, the sorted numbers (from 0) of lines to drop, one
    row per row of ``docs``.  A null text has no lines, an empty one has one.  Rows that repeat a key are taken
    for one document.  Rows with a null key are left out; other columns are not read.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text")).filter("id is not null")
    hashes = ", ".join(f"{name} long" for name in HASHES)
    lines = stored(rows.mapInArrow(read_lines, f"id long, line long, content binary, length long, {hashes}, text string"), "lines", "zstd")
    hashed = lines.filter("text is not null")

    # Candidates go by a short hash of their content; contents that share one are all compared.
    def short(content: str) -> Column:
        return F.xxhash64(content).bitwiseAND((1 << 48) - 1)

    def linked(pairs: DataFrame) -> DataFrame:
        involved = pairs.select(F.explode(F.array("a", "b")).alias("short")).distinct()
        wording = possible_members(hashed.select(short("content").alias("short"), "content", "text"), involved, "short").filter("possible")
        wording = stored(wording.select("short", "content", "text").dropDuplicates(["content"]), "line-texts", "zstd")
        left = wording.select(F.col("short").alias("one"), F.col("content").alias("a"), F.col("text").alias("left_text"))
        right = wording.select(F.col("short").alias("two"), F.col("content").alias("b"), F.col("text").alias("right_text"))
        # Pairs are few bytes but much work, so they are dealt to all cores and not merged by their size.
        parts = max(4 * pairs.sparkSession.sparkContext.defaultParallelism, wording.count() // TEXTS)
        compared = pairs.select(F.col("a").alias("one"), F.col("b").alias("two")).join(left, "one")
        compared = compared.repartition(parts, "two").join(right.repartition(parts, "two"), "two")
        return stored(compared.select("a", "b", "left_text", "right_text").mapInArrow(linked_pairs, "a binary, b binary"), "line-links")

    kind = "a long, b long, key long, length long, sketch long, more long, short long"
    distinct = hashed.groupBy("content").agg(*(F.min(name).alias(name) for name in ["length", *HASHES]))
    packs = distinct.select(short("content").alias("short"), "length", *HASHES).mapInArrow(pack_blocks, "pack long, rows binary")
    found = stored(packs.repartition("pack").sortWithinPartitions("pack").mapInArrow(compare_packs, kind), "line-pairs")
    pairs = found.filter("a is not null").select("a", "b").distinct()
    links = linked(pairs)
    groups = connected_components(links)
    unfinished = found.filter("key is not null").select("key", "length", "sketch", "more", "short")
    if not unfinished.isEmpty():
        named = groups.union(groups.select("component", "component")).distinct().select(short("node").alias("short"), F.xxhash64("component").alias("group"))
        keyed = stored(unfinished.join(named, "short", "left").withColumn("group", F.coalesce("group", "short")), "unfinished-lines")
        mixed = keyed.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low < high").select("key")
        dealt = keyed.join(mixed, "key", "left_semi").repartition("key").sortWithinPartitions("key", "length")
        more = stored(dealt.mapInArrow(compare_groups, kind).select("a", "b").distinct().join(pairs, ["a", "b"], "left_anti"), "more-line-pairs")
        if not more.isEmpty():
            groups = connected_components(groups.select("node", "component").union(linked(more)).toDF("a", "b"))

    # A group is named by its smallest content, which names itself only in the groups of others.
    members = groups.union(groups.select("component", "component")).distinct()
    occurring = lines.groupBy("content").agg(F.min(F.struct("id", "line")).alias("first"), F.count(F.lit(1)).alias("n"))
    grouped = stored(
        occurring.join(members, F.col("content") == F.col("node"), "left").filter("component is not null or n > 1")
        .select("content", "first", F.coalesce("component", "content").alias("component")),
        "line-groups",
    )
    first = grouped.groupBy("component").agg(F.min("first").alias("keep"))
    shared = stored(grouped.join(first, "component").select("content", "keep"), "repeated-lines")
    dropped = (
        possible_members(lines.select("id", "line", "content"), shared, "content").filter("possible").join(shared, "content").filter("struct(id, line) != keep")
        .groupBy("id").agg(F.sort_array(F.collect_set("line")).alias("repeated"))
    )
    counted = rows.select("id", F.coalesce(F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"), F.lit(""))) + 1, F.lit(0)).cast("long").alias("n_lines"))
    return counted.join(dropped, "id", "left").select(
        F.col("id").alias(key), "n_lines", F.coalesce("repeated", F.array().cast("array<long>")).alias("repeated")
    )
