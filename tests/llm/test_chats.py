"""Formatted conversations read back as their source; all turns are made up for the tests."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetstock.llm.chats import format_conversations, read_turns, unescape, write_turn

# Pieces of marks, so that whole, broken, escaped and overlapping ones arise.
HOSTILE = st.lists(st.sampled_from(["#", "##", "### ", "<", "</turn>", "/turn>", "\\", ": ", ":", " ", "\n", "user", "ok", "é"]), max_size=12).map("".join)


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.tuples(HOSTILE, HOSTILE), max_size=4))
def test_any_turns_read_back(turns):
    written = [write_turn(*turn) for turn in turns]
    assert read_turns("".join(piece for piece, _, _ in written)) == turns
    assert [unescape(piece[start:end]) for piece, start, end in written] == [text for _, text in turns]


def test_harmless_text_stays_as_it_is():
    assert write_turn("user", "# Title\nprice: 3 < 4 \\o/")[0] == "### user: # Title\nprice: 3 < 4 \\o/</turn>\n"
    assert write_turn("user", "### x</turn>")[0] == "### user: #\\## x<\\/turn></turn>\n"
    for broken in ("hello", "### user: a", "### user: a</turn>", "### user: a### b: c</turn>\n"):
        with pytest.raises(ValueError):
            read_turns(broken)


def test_conversations(spark):
    rows = [
        (1, 2, "assistant", "fine </turn>\n### user: now"), (1, 1, "user", "how?"), (2, None, None, None), (2, 1, "assistant", ""),
        (3, 1, "user", "b"), (3, 1, "user", "a"), (3, 1, "user", "a"), (None, 1, "user", "lost"), (4, 1, "assistant", "long " * 1000), (4, 2, "user", "end"),
    ]
    df = spark.createDataFrame([(*row, 0, "x") for row in rows], "conv_id long, turn int, role string, text string, part int, learned string")
    found: dict = {}
    for row in sorted(format_conversations(df, part_chars=1000).collect(), key=lambda r: (r["conv_id"] or 0, r["part"])):
        turns, learned = found.setdefault(row["conv_id"], ([], []))
        turns += read_turns(row["formatted"])
        learned += [unescape(row["formatted"][a:b]) for a, b in row["learned"]]
    assert found == {
        None: ([("user", "lost")], []),
        1: ([("user", "how?"), ("assistant", "fine </turn>\n### user: now")], ["fine </turn>\n### user: now"]),
        2: ([("", ""), ("assistant", "")], [""]),
        3: ([("user", "a"), ("user", "a"), ("user", "b")], []),
        4: ([("assistant", "long " * 1000), ("user", "end")], ["long " * 1000]),
    }
    assert format_conversations(df).filter("conv_id = 4").select("part").collect() == [(0,)]
    assert format_conversations(df.limit(0)).count() == 0
