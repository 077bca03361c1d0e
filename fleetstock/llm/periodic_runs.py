"""Stretches of text that repeat with a period, such as looped output or copied table rows.

A stretch of words has period ``q`` if words ``q`` apart are identical.  The words of a text are matched with
their earlier occurrences; matches at one distance that follow each other form a diagonal, and a diagonal that
ends after enough matches is a run.

Only distances that can still become a run are followed.  A run of period ``q`` has at least two periods, so its
diagonal is ``q`` matches long; distances from 16 on are therefore followed by phrases of 4 words, from 32 on by
phrases of 8, and so on.  A phrase is known by the number of its two halves, and only phrases that occur twice in
a text are kept.  This bounds the matches to a few per word and doubling, even in a text of one repeated word.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstock.llm.batches import parts_by_size

# A run has at least so many words, and at least two periods.
LEAST_WORDS = 12
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def expand(first: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of each range, and the index of the range that each comes from."""
    lengths = stop - first
    owner = np.repeat(np.arange(len(first)), lengths)
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths) + first[owner], owner


def repeated_names(places: np.ndarray, keys: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A number for each key that occurs at two places or more; other places keep a number of their own, below 0."""
    _, name, times = np.unique(keys, return_inverse=True, return_counts=True)
    again = times[name] > 1
    names = -1 - np.arange(size, dtype=np.int64)
    names[places[again]] = name[again]
    return names, places[again]


def diagonals(words: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Diagonals with enough matches for a run: their distances, first matches and ends (exclusive).

    ``words`` numbers the words of several texts, no number in two texts; a number below 0 matches nothing.
    ``longest`` is the length of the longest text.
    """
    size = len(words)
    known = words >= 0
    names, places = repeated_names(np.flatnonzero(known), words[known], size)
    levels = [names]
    width = 1
    while len(places) and 8 * width <= longest:
        # Phrases of twice the words, from those whose halves both repeat.
        inside = places[places + width < size]
        inside = inside[names[inside + width] >= 0]
        names, places = repeated_names(inside, names[inside] * size + names[inside + width], size)
        width *= 2
        levels.append(names)
        least, most = (1, 7) if width == 2 else (2 * width, 4 * width - 1)
        # Earlier occurrences of the phrases that start at every width-th word, within the distances followed.
        order = np.argsort(names[places], kind="stable")
        keys = names[places[order]] * size + places[order]
        at = places[places % width == 0]
        base = names[at] * size
        found, owner = expand(
            np.searchsorted(keys, base + np.maximum(at - most, 0)), np.searchsorted(keys, base + np.maximum(at - least, -1), side="right")
        )
        at = at[owner]
        lag = at - places[order[found]]
        order = np.lexsort((at, lag))
        at, lag = at[order], lag[order]
        # Phrases that touch on one diagonal join; single words or shorter phrases then complete both ends.
        joined = (np.diff(lag, prepend=0) == 0) & (np.diff(at, prepend=-1) == width)
        begins = np.flatnonzero(~joined)
        first, end, lag = at[begins], at[np.append(begins[1:], len(at)) - 1] + width if len(at) else at, lag[begins]
        for step in range(len(levels) - 2, -1, -1):
            half, name = 1 << step, levels[step]
            before = first - half
            fits = before >= lag
            fits[fits] = name[before[fits]] == name[before[fits] - lag[fits]]
            first = np.where(fits, before, first)
            fits = end + half <= size
            fits[fits] = name[end[fits]] == name[end[fits] - lag[fits]]
            end = np.where(fits, end + half, end)
        enough = end - first + lag >= np.maximum(LEAST_WORDS, 2 * lag)
        yield lag[enough], first[enough], end[enough]


def find_runs(texts: list[bytes]) -> Iterator[tuple[list[dict], bytes]]:
    """The runs of each text by start and period, and its words without the repetitions."""
    split = [text.split() for text in texts]
    sizes = np.array([len(words) for words in split])
    starts = np.cumsum(sizes + 1) - sizes - 1
    numbers = count()
    # One sequence of all texts, with a number that matches nothing after each.
    flat: list[int] = []
    for words in split:
        own = dict(zip(dict.fromkeys(words), numbers))
        flat.extend(map(own.__getitem__, words))
        flat.append(-1)
    found = list(diagonals(np.array(flat, dtype=np.int64), int(sizes.max(initial=0))))
    lag, first, end = (np.concatenate([part[i] for part in found]) if found else np.zeros(0, np.int64) for i in range(3))
    # A stretch with several periods counts for the smallest, which comes first.
    order = np.lexsort((lag, end, first - lag))
    lag, first, end = lag[order], first[order], end[order]
    start = first - lag
    new = (np.diff(start, prepend=-1) != 0) | (np.diff(end, prepend=-1) != 0)
    lag, first, end, start = lag[new], first[new], end[new], start[new]
    order = np.lexsort((lag, start))
    lag, first, end, start = lag[order], first[order], end[order], start[order]
    kept = np.cumsum(np.bincount(first, minlength=len(flat) + 1) - np.bincount(end, minlength=len(flat) + 1)) == 0
    bounds = np.searchsorted(start, np.append(starts, len(flat)))
    for words, begin, a, b in zip(split, starts.tolist(), bounds.tolist(), bounds[1:].tolist(), strict=False):
        runs = [
            {"start": s - begin, "length": e - s, "period": q}
            for s, e, q in zip(start[a:b].tolist(), end[a:b].tolist(), lag[a:b].tolist(), strict=True)
        ]
        if runs:
            words = [word for word, keep in zip(words, kept[begin : begin + len(words)].tolist(), strict=True) if keep]
        yield runs, b" ".join(words)


def periodic_runs(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``runs`` and ``collapsed`` of every text.

    Words are parted by ASCII white space and numbered from 0.  ``runs`` lists every stretch of at least 12 words
    and two periods that no neighbouring word extends, with its ``start``, ``length`` and smallest ``period``, by
    start and period; runs may overlap.  ``collapsed`` holds the words joined by single spaces, but of each run only
    the first period.  A null or blank text has no runs and an empty ``collapsed``.  Repeated rows give repeated
    results; other columns are not read.
    """
    rows = docs.select(F.col(key), F.col(text).cast("string").alias("_text"))
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts_by_size(batch, 1):
                texts = part.column(1).cast(pa.binary()).to_pylist()
                found = list(find_runs([value or b"" for value in texts]))
                runs, collapsed = pa.array([r for r, _ in found], pa.list_(run)), pa.array([c for _, c in found], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(0), runs, collapsed.cast(pa.string())], names=[key, "runs", "collapsed"])

    return rows.mapInArrow(find, f"`{key}` {rows.schema[key].dataType.simpleString()}, runs {RUNS}, collapsed string")
