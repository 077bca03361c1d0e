"""Nearest neighbours against brute force, and the pipeline from raw documents to token ids."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from fleetstock.llm.nearest import search


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(800, 24)).astype(np.float32)
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 24), (902, [None] * 24), (903, [float("nan")] * 24), (904, [1.0]), (None, rows[0][1]), (905, [float("inf")] * 24)]
    df = spark.createDataFrame([*rows, *odd, rows[3]], "vec_id long, embedding array<float>")
    found: dict[int, list] = {}
    for r in search(df, F.col("vec_id") % 20 == 0, nearest=5).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert set(found) == set(range(0, 800, 20))
    exact, hits = vectors.astype(np.float64), 0
    for query, rows in found.items():
        scores = exact @ exact[query]
        scores[query] = -np.inf
        hits += len({i for i, _ in rows} & set(np.lexsort((np.arange(800), -scores))[:5].tolist()))
        assert np.allclose([s for _, s in rows], scores[[i for i, _ in rows]]) and len(rows) == 5
    assert hits >= 0.9 * 5 * len(found)
    assert [i for i, _ in found[100]] == [101, 102, 103, 104, 105]
    assert search(df.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_one_long_vector_hides_no_neighbours(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6000, 32))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    vectors[7] *= 10
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found: dict[int, set] = {}
    for r in search(df, F.col("vec_id") % 50 == 0).collect():
        found.setdefault(r["query_id"], set()).add(r["vec_id"])
    hits = 0
    for query in range(0, 6000, 50):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(found[query] & set(np.argsort(-scores)[:20].tolist()))
        assert len(found[query]) == 20
    assert hits >= 0.9 * 20 * len(found)


def test_language_stage_judges_by_what_labels_teach(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    lettered = docs.filter(F.col("text").rlike(r"\p{L}"))
    unlabelled = corpus_pipeline.keep_languages(spark, docs.withColumn("lang", F.lit(None).cast("string")), odd_dir)
    assert unlabelled.count() == lettered.count() > 0
    # Made-up letters that no language has.
    noise = "".join(np.random.default_rng(2).choice(list("qxzjkvwpfbç "), 2000))
    strange = docs.limit(1).withColumns({"doc_id": F.lit(-5).cast(docs.schema["doc_id"].dataType), "text": F.lit(noise), "lang": F.lit(None).cast("string")})
    kept = corpus_pipeline.keep_languages(spark, docs.unionByName(strange), odd_dir)
    assert kept.filter("doc_id = -5").count() == 0
    assert kept.count() >= 0.95 * lettered.count()


def test_pipeline_keeps_clean_documents_once_each_stage(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    docs = docs.union(docs.limit(3))
    kept = corpus_pipeline.keep_languages(spark, docs, odd_dir)
    assert kept.columns == docs.columns and kept.filter("text is null").count() == 0
    once = corpus_pipeline.drop_copies(spark, kept, odd_dir)
    assert once.columns == docs.columns
    assert once.count() == once.select(F.regexp_replace("text", r"\s", "")).distinct().count() == once.select("doc_id").distinct().count()
    assert [name for name, _ in corpus_pipeline.STAGES] == ["language", "exact copies", "near copies", "mix", "encode"]
