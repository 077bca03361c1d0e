"""Collocations against a plain count of all phrases, on texts that the tests build."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from fleetstock.llm.collocations import collocations

COLUMNS = "lang rank phrase a l r n score".split()


def plain_collocations(rows: list[tuple[str | None, str | None]], best: int) -> list[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, f in counts.items():
        n = sum(a for phrase, a in f.items() if len(phrase) == 1)
        candidates = {phrase: a for phrase, a in f.items() if len(phrase) > 1 and a >= 30}
        absorbed = set()
        for phrase, a in candidates.items():
            for size in range(2, len(phrase)):
                absorbed |= {p for i in range(len(phrase) - size + 1) if 100 * a >= 80 * f[p := phrase[i : i + size]]}
        scores = []
        for phrase, a in candidates.items():
            if phrase not in absorbed:
                score, _, left, right = min((2_000_000 * a // (f[phrase[:k]] + f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase)))
                scores.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scores)[:best], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(result)


def mixed_texts(seed: int) -> list[tuple[str | None, str | None]]:
    """Made-up texts in which some phrases recur whole and others only in part."""
    rng = random.Random(seed)
    common = [f"w{i}" for i in range(40)]
    fixed = [rng.choices(common + ["Ünique", "Rare", "zx"], k=rng.randint(2, 6)) for _ in range(60)]
    rows: list[tuple[str | None, str | None]] = [(None, "a"), ("", "a"), ("\t , .", None), ("only few words", "few")]
    for i in range(400):
        words: list[str] = []
        while len(words) < 80:
            words += rng.choice(fixed) if rng.random() < 0.6 else rng.choices(common, k=3)
            if rng.random() < 0.2:
                words[-1] += rng.choice([",", ".", "\r\n", " ! "])
        rows.append((rng.choice(" \t").join(words), ("a", "b", None)[i % 3]))
    return rows


@pytest.mark.parametrize("best", [5, 40, 2000])
def test_equals_a_plain_count(spark, best):
    rows = mixed_texts(best)
    df = spark.createDataFrame([(*row, "x", 1, 2) for row in rows], "text string, lang string, phrase string, a int, n int")
    found = collocations(df, best=best)
    assert found.columns == COLUMNS
    expected = plain_collocations(rows, best)
    assert sorted(tuple(row) for row in found.collect()) == expected and len(expected) >= 15


def test_nothing_to_count(spark):
    df = spark.createDataFrame([(None, None), ("a b", "x")], "text string, lang string")
    assert collocations(df).count() == 0 and collocations(df.limit(0)).count() == 0
    repeated = df.crossJoin(spark.range(40))
    assert [tuple(row) for row in collocations(repeated).collect()] == [("x", 1, "a b", 40, 40, 40, 80, 1_000_000)]
