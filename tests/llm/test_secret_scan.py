"""The secret scan against a plain re-statement.  All credentials here are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import string

from fleetstock.llm.secret_scan import CHARS_PER_TOKEN, CHARS_PER_WORD_TOKEN, KINDS, KNOWN, find_secrets, vocabulary

RUNS = {
    "assign": (r"""(?:[Pp]assword|PASSWD|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]+)", 32),
}


def encoding():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return vocabulary(file.read())


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """Every span, each string compared with all spans of the known forms."""
    known = [(m.start(), KINDS.index(kind), m.end()) for kind, (form, least) in RUNS.items() for m in re.finditer(form, text) if len(m[1]) >= least]
    found = list(known)
    for m in re.finditer(r"[A-Za-z0-9+/_=-]+", text):
        shares = any(at < m.end() and m.start() < end for at, _, end in known)
        if len(m[0]) < 16 or not re.search("[A-Za-z]", m[0]) or KNOWN.fullmatch(m[0]) or shares:
            continue
        limit = CHARS_PER_TOKEN if len(m[0]) >= 20 and re.search("[0-9]", m[0]) else CHARS_PER_WORD_TOKEN
        if len(m[0]) / len(encoding().encode_ordinary(m[0])) < limit:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def test_spans_equal_those_of_a_plain_scan():
    rng = random.Random(5)
    marks = ["password=", "Password: ", "PASSWD = '", 'secret":"', "api_key=", "AKIA", " ", " ", "\n", ".", "é", "=", "/"]
    alphabets = [string.hexdigits[:16], string.ascii_letters, string.ascii_letters + string.digits, string.ascii_uppercase + string.digits, string.digits]
    seen = set()
    for _ in range(400):
        parts = [rng.choice(marks) if rng.random() < 0.5 else "".join(rng.choices(rng.choice(alphabets), k=rng.randrange(1, 45))) for _ in range(30)]
        text = "".join(parts)
        assert find_secrets(text, encoding()) == plain_spans(text)
        seen.update(kind for _, kind, _ in plain_spans(text))
    assert seen == {0, 1, 2, 3}


def test_random_strings_of_letters_are_found_and_words_are_not():
    rng = random.Random(6)
    keys = ["".join(rng.choices(string.ascii_letters, k=16 + i % 20)) for i in range(300)]
    assert sum(find_secrets(f"use {key} here", encoding()) == [(4, 3, 4 + len(key))] for key in keys) >= 270
    words = "internationalisation Datenschutzgrundverordnung responsabilidades anticonstitutionnellement src/main/resources/application self-explanatory-headline"
    assert find_secrets(words, encoding()) == []


def test_a_long_text_of_many_spans():
    text = "token=abcdefgh1 " * 200_000
    assert len(find_secrets(text, encoding())) == 200_000
