"""Languages of texts in scripts that the labels teach, or don't; all texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from fleetstock.llm.language import identify_languages, learn_languages

SYLLABLES = {
    "en": "the and ing er on re ed ti st nd is of sh".split(),
    "fr": "eau le la que ou re ai on é è ç ment un".split(),
    "el": "και το της ου σι μα ρα ει αι νο πο".split(),
}


def sentence(lang: str, seed: int, n: int = 40) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n))


def test_scripts_narrow_the_languages(spark):
    taught = [(i, sentence(lang, i), lang) for i, lang in enumerate([*["en", "fr"] * 60, *["el"] * 3])]
    model = learn_languages(spark.createDataFrame(taught, "doc_id long, text string, lang string"))
    cases = {
        1: (sentence("en", 1000), "en"), 2: (sentence("fr", 1001), "fr"),
        # Greek letters in words that the few Greek labels never had.
        3: ("ζωή ψυχή ξίφος φως βάθος " * 8, "el"),
        4: (f"{sentence('en', 1002, 60)} {sentence('el', 1003, 20)}", "en"),
    }
    strange = {10: "пример текста " * 9, 11: "пример текста " * 70, 12: "日本語の文章 " * 30, 13: "שלום עולם " * 50, 14: "и"}
    rows = [(i, text) for i, (text, _) in cases.items()] + [*strange.items(), (20, None), (21, ""), (22, "12 !?"), (1, cases[1][0])]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"lang_pred": F.lit("x"), "fit": F.lit(0), "lang": F.lit("fr")})
    found = identify_languages(df, model).collect()
    assert len(found) == len(rows)
    by_id = {row["doc_id"]: row for row in found}
    assert {i: by_id[i]["lang_pred"] for i in cases} == {i: lang for i, (_, lang) in cases.items()}
    assert [s["lang"] for s in by_id[4]["spans"]] == ["en", "el"]
    assert all(by_id[i]["fit"] > 0 for i in (1, 2, 4))
    assert all(by_id[i]["fit"] < -0.5 and by_id[i]["lang_pred"] in SYLLABLES for i in strange)
    assert all((by_id[i]["lang_pred"], by_id[i]["score"], by_id[i]["spans"]) == ("und", 0, []) for i in (20, 21, 22))
