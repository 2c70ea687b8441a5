"""Corpus operators that learn or search by hashing, by their quality on rows held out of training."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm.cross_polytope import embedding_neighbours, nearest_neighbours
from riskloom.llm.ftrl_toxicity import document_toxicity, learn_toxicity, toxicity
from riskloom.llm.ordinal_quality import document_quality, keep_good, learn_quality, rate_quality
from riskloom.llm.ppm_language import byte_grams, document_languages, identify, learn_contexts


@pytest.fixture(scope="module")
def large(data_dir):
    return f"{data_dir}/sf0.1"


def test_neighbours_found_against_all_pairs(spark, large):
    rows = spark.read.parquet(f"{large}/embeddings.parquet").toPandas()
    rows = rows[[v is not None and None not in list(v) and np.isfinite(np.asarray(v, float)).all() and np.any(v) for v in rows["embedding"]]]
    x, ids = np.stack(rows["embedding"]).astype(float), rows["vec_id"].to_numpy()
    found = embedding_neighbours(spark, large).toPandas().groupby("query_id")["vec_id"].apply(set)
    queries = np.flatnonzero(ids % 20 == 0)
    assert set(found.index) == set(ids[queries])
    hits = 0
    for q in queries:
        score = x @ x[q]
        score[q] = -np.inf
        hits += len(found[ids[q]] & set(ids[np.lexsort((ids, -score))[:20]]))
    assert hits / (20 * len(queries)) >= 0.9


@pytest.mark.parametrize("uneven", ["one long vector", "log-normal norms"])
def test_neighbours_found_where_norms_differ(spark, large, uneven):
    rows = spark.read.parquet(f"{large}/embeddings.parquet").toPandas()
    rows = rows[[v is not None and None not in list(v) and np.isfinite(np.asarray(v, float)).all() and np.any(v) for v in rows["embedding"]]]
    x, ids = np.stack(rows["embedding"]).astype(float), rows["vec_id"].to_numpy()
    # The lengths are made up for this test.
    lengths = np.where(np.arange(len(x)) == 7, 3.0, 1.0) if uneven == "one long vector" else np.exp(np.random.default_rng(0).normal(0, 0.3, len(x)))
    x *= lengths[:, None]
    table = spark.createDataFrame(list(zip(ids.tolist(), x.tolist())), "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, "id % 20 = 0").toPandas().groupby("query_id")["vec_id"].apply(set)
    queries = np.flatnonzero(ids % 20 == 0)
    hits = 0
    for q in queries:
        score = x @ x[q]
        score[q] = -np.inf
        hits += len(found[ids[q]] & set(ids[np.lexsort((ids, -score))[:20]]))
    share = hits / (20 * len(queries))
    assert share >= 0.9, share


def test_small_tables_are_searched_whole(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 2.0]), (4, [0.0, 0.0]), (5, None), (6, [float("nan"), 1.0]), (7, [None, 1.0]), (None, [1.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, "id = 0").orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(1, 1.0), (2, 1.0), (3, 0.0)]
    assert nearest_neighbours(table.limit(0), "id = 0").count() == 0


def test_vectors_of_each_size_are_searched(spark):
    # The overlong vectors are made up for this test.
    rows = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [0.0, 2.0]), (3, [1.0, 0.0, 5.0]), (4, [2.0, 0.0, 0.0])]
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "id in (0, 3)")
    assert [(r.query_id, r.vec_id, r.score) for r in found.orderBy("query_id", "rank").collect()] == [(0, 1, 1.0), (0, 2, 0.0), (3, 4, 2.0)]


def test_toxic_documents_held_out_of_training(spark, large):
    labels = spark.read.parquet(f"{large}/labels.parquet").select("doc_id", "toxic").where("toxic is not null")
    known = document_toxicity(spark, large).where("held_out").join(labels, "doc_id").groupBy("toxic").agg(F.avg("predicted").alias("p")).collect()
    share = {r.toxic: r.p for r in known}
    assert share[1] >= 0.8 and share[0] <= 0.05


def test_languages_held_out_of_training(spark, large):
    lang = spark.read.parquet(f"{large}/documents.parquet").select("doc_id", "lang").where("lang is not null")
    right = document_languages(spark, large).where("held_out and lang_pred <> 'und'").join(lang, "doc_id")
    assert right.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] >= 0.95


def test_language_of_a_text_does_not_depend_on_its_neighbours(spark, large):
    known = spark.read.parquet(f"{large}/documents.parquet").select("text", "lang")
    model = learn_contexts(known)
    texts = [r.text for r in known.where("text is not null").limit(40).collect()] + ["die", "a", "é", "the", "", "die", "la la", "x" * 300_000]
    table = lambda rows: spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    judged = lambda rows: {r.doc_id: (r.lang_pred, round(r.score, 9)) for r in identify(table(rows), model).collect()}
    rows = list(enumerate(texts))
    together = judged(rows)
    assert judged(rows[::-1]) == together
    for row in rows[36:]:
        assert judged([row]) == {row[0]: together[row[0]]}


def plain_bits(model_texts, text, depth=4):
    """Code length of ``text`` after counts of every context in ``model_texts``, byte by byte."""
    counts = {}
    fold = lambda t: b" " * depth + bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in t.encode())
    for data in map(fold, model_texts):
        for i in range(depth, len(data)):
            for k in range(depth + 1):
                after = counts.setdefault(data[i - k:i], {})
                after[data[i]] = after.get(data[i], 0) + 1
    data, bits = fold(text), 0.0
    for i in range(depth, len(data)):
        for k in range(depth, -2, -1):
            after = counts.get(data[i - k:i], {}) if k >= 0 else {}
            if k < 0:
                bits += 8
            elif data[i] in after:
                bits -= np.log2(after[data[i]] / (sum(after.values()) + len(after)))
                break
            elif after:
                bits -= np.log2(len(after) / (sum(after.values()) + len(after)))
    return bits


def test_code_lengths_match_a_plain_context_tree(spark):
    texts = {"en": ["the cat sat on the mat", "a dog and the cat"], "de": ["die katze sass auf der matte", "der hund und die katze"]}
    model = learn_contexts(spark.createDataFrame([(t, lang) for lang, own in texts.items() for t in own], "text string, lang string"))
    for text in ["the katze", "zz", "d", "und the dog"]:
        data = np.frombuffer(text.encode(), np.uint8)
        found = model.price(byte_grams(data, np.array([0, len(data)]))).sum(axis=0)
        assert np.allclose(found, [plain_bits(texts[lang], text) for lang in model.languages], atol=1e-3)


def test_quality_follows_the_labels(spark, large):
    labels = spark.read.parquet(f"{large}/labels.parquet").select("doc_id", "quality").where("quality is not null")
    rated = document_quality(spark, large).join(labels, "doc_id").groupBy("quality").agg(F.avg((F.col("top_chance") >= 0.3).cast("int")).alias("kept"))
    kept = {r.quality: r.kept for r in rated.collect()}
    assert kept[1] >= 0.97 and kept[0] <= 0.3


def test_texts_without_words_and_models_without_labels(spark):
    docs = spark.createDataFrame([(1, None, "en"), (2, "", None), (3, "12 !", "en"), (4, "hello there", "en")], "doc_id long, text string, lang string")
    assert {r.lang_pred for r in identify(docs, learn_contexts(docs.where("doc_id < 0"))).collect()} == {"und"}
    spoken = {r.doc_id: r.lang_pred for r in identify(docs, learn_contexts(docs)).collect()}
    assert spoken == {1: "und", 2: "und", 3: "und", 4: "en"}
    nothing = docs.where("doc_id < 0").select(F.lit(1).cast("long").alias("order"), "text", F.lit(1).alias("toxic"), F.lit(1).alias("grade"))
    assert toxicity(docs, learn_toxicity(nothing)).where("score between 0 and 1").count() == 4
    assert rate_quality(docs, learn_quality(nothing)).count() == 4
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert keep_good(docs, docs, labels).columns == docs.columns
