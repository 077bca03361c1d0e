"""Periodic runs against a plain search over all stretches, on texts that the tests build."""

from __future__ import annotations

import random
import time

import pytest

from fleetstock.llm.periodic_runs import find_runs, periodic_runs


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Every run by its definition: the longest stretches of each period, kept for their smallest period."""
    smallest: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(12, 2 * period):
                smallest.setdefault((start, end), period)
            start = max(start + 1, end - period + 1)
    return sorted((start, end - start, period) for (start, end), period in smallest.items())


def plain_collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def looped(rng: random.Random) -> list[str]:
    """Words with loops in loops, from few different words so that short repeats abound."""
    words = rng.choices("abc"[: rng.randint(1, 3)], k=rng.randint(0, 30))
    for _ in range(rng.randint(0, 4)):
        a = rng.randint(0, len(words))
        b = rng.randint(a, min(len(words), a + 25))
        words[a:b] = words[a:b] * rng.randint(1, 5) + words[a : a + rng.randint(0, b - a)]
    return words


def test_runs_equal_a_plain_search():
    rng = random.Random(0)
    texts = [looped(rng) for _ in range(3000)]
    found = list(find_runs([" ".join(words).encode() for words in texts]))
    seen = 0
    for words, (runs, collapsed) in zip(texts, found, strict=True):
        expected = plain_runs(words)
        seen += len(expected)
        assert [(r["start"], r["length"], r["period"]) for r in runs] == expected
        assert collapsed.decode() == plain_collapse(words, expected)
    assert seen > 1000


def test_long_periods_and_very_long_texts():
    rng = random.Random(1)
    block = [f"w{rng.randint(0, 400)}" for _ in range(5003)]
    text = ["start", *block, *block, *block[:77], "end"]
    ((runs, collapsed),) = find_runs([" ".join(text).encode()])
    assert runs == [{"start": 1, "length": 2 * 5003 + 77, "period": 5003}]
    assert collapsed.decode().split() == ["start", *block, "end"]
    began = time.monotonic()
    ((runs, collapsed),) = find_runs([b"same " * 400_000])
    assert runs == [{"start": 0, "length": 400_000, "period": 1}] and collapsed == b"same"
    assert time.monotonic() - began < 60


@pytest.fixture(scope="module")
def docs(spark):
    loop = "one two three " * 5
    rows = [(1, loop), (2, None), (3, ""), (4, " \t\n"), (5, "no loop here"), (6, f"a\x0b{loop}\x85 z"), (None, loop), (1, loop), (7, "x\xa0y " * 12)]
    schema = "doc_id long, text string, runs int, collapsed string, start long"
    return spark.createDataFrame([(i, text, 0, "other", -1) for i, text in rows], schema)


def test_nulls_blanks_repeats_and_clashing_columns(docs):
    found = sorted((row["doc_id"] or 0, [tuple(r) for r in row["runs"]], row["collapsed"]) for row in periodic_runs(docs).collect())
    loop = [(0, 15, 3)], "one two three"
    assert found == [
        (0, *loop), (1, *loop), (1, *loop), (2, [], ""), (3, [], ""), (4, [], ""), (5, [], "no loop here"),
        (6, [(1, 15, 3)], "a one two three \x85 z"), (7, [(0, 12, 1)], "x\xa0y"),
    ]
    assert periodic_runs(docs.limit(0)).count() == 0
