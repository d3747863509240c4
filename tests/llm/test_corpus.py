"""Source mixing, vector search and the pipeline."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from meterline.llm import ann, mixing

SIZES = {"a": 400, "b": 100, "c": 50, None: 20}


def sources(spark):
    rows = [(f"{s}{i}", "word " * (4 + i % 7), s) for s, n in SIZES.items() for i in range(n)]
    return spark.createDataFrame(rows, "doc_id string, text string, source string")


def shares(rows) -> dict:
    words = Counter()
    for r in rows:
        words[r.source] += len(r.text.split()) + 1
    return {s: n / words.total() for s, n in words.items()}


def test_mixing_uses_every_document_within_the_pass_limit(spark):
    docs = sources(spark).withColumn("mix_pass", F.lit("clash"))
    got = mixing.mix(docs, max_passes=3.0).collect()
    uses = Counter(r.doc_id for r in got)
    assert len(uses) == sum(SIZES.values()) and max(uses.values()) == 3
    # Weights follow one power of the shares: the smallest source is passed three times, the largest once.
    own, mixed = shares(docs.collect()), shares(got)
    power = 1 - math.log(3) / math.log(own["a"] / own[None])
    raised = {s: p**power for s, p in own.items()}
    assert all(abs(mixed[s] - w / sum(raised.values())) < 0.01 for s, w in raised.items())


def test_mixing_meets_an_entropy_and_a_budget(spark):
    docs = sources(spark)
    mixed = shares(mixing.mix(docs, target_entropy=1.2, max_passes=1000.0).collect())
    assert abs(-sum(p * math.log(p) for p in mixed.values()) - 1.2) < 0.02
    used = mixing.mix(docs, budget=1000, max_passes=2.0).collect()
    assert 900 <= sum(len(r.text.split()) + 1 for r in used) <= 1000


def test_every_stretch_of_a_mixture_has_the_weights(spark):
    got = sorted(mixing.mix(sources(spark), max_passes=2.0).collect(), key=lambda r: r.mix_place)
    assert 0 <= got[0].mix_place and got[-1].mix_place <= 1
    whole, half = shares(got), shares(got[: len(got) // 2])
    assert all(abs(whole[s] - half[s]) < 0.08 for s in whole)


def test_unspaced_text_counts_by_its_length(spark):
    texts = {"two words": 3, "中文" * 500: 1001, "ひらがな": 5, "ภาษาไทย" * 4: 8, "x" * 800: 101, "𠀀𠀁": 3, " ": 1, None: 1}
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r.text: r.n for r in rows.select("text", mixing.tokens(rows.text).alias("n")).collect()} == texts
    docs = [(i, "中" * 99, "zh") for i in range(40)] + [(100 + i, "word " * 99, "en") for i in range(40)]
    used = mixing.mix(spark.createDataFrame(docs, "doc_id long, text string, source string"), budget=4000).collect()
    assert 3800 <= 100 * len(used) <= 4000


def test_mixing_handles_odd_rows(spark):
    rows = [(1, None, "a"), (1, None, "a"), (None, "", None), (2, "x " * 100000, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {(r.doc_id, r.source) for r in mixing.mix(docs).collect()} == {(1, "a"), (None, None), (2, "b")}
    assert mixing.mix(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        mixing.mix(docs, max_passes=0.5)


def brute_force(rows, queries, k=5):
    ids, matrix = np.array([i for i, _ in rows]), np.array([v for _, v in rows], float)
    unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    found = {}
    for q in queries:
        scores = unit @ unit[np.flatnonzero(ids == q)[0]]
        order = [i for i in np.lexsort((ids, -np.round(scores, 12))) if ids[i] != q][:k]
        found[q] = ids[order].tolist()
    return found


def test_vector_search_recall(spark, tables_mid):
    vectors = spark.read.parquet(os.path.join(tables_mid, "embeddings.parquet"))
    queries = vectors.where("vec_id % 20 = 0")
    found = defaultdict(set)
    for r in ann.search(ann.index(vectors, shard_rows=200), queries).collect():
        found[r.query_id].add(r.vec_id)
    exact = brute_force([(r.vec_id, r.embedding) for r in vectors.collect()], [r.vec_id for r in queries.collect()])
    assert sum(len(found[q] & set(near)) for q, near in exact.items()) >= 0.9 * sum(map(len, exact.values()))


def test_vector_search_handles_odd_rows(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=4).tolist()) for i in range(20)] + [(100 + i, [1.0, 1.0, 0.0, 0.0]) for i in range(30)]
    odd = [(50, None), (51, [0.0] * 4), (52, [1.0, None, 0.0, 0.0]), (53, [float("nan")] * 4), (54, [float("inf"), 0.0, 0.0, 0.0]), (55, [])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("score", F.lit("clash"))
    got = ann.search(ann.index(vectors), vectors).collect()
    found = defaultdict(list)
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        found[r.query_id].append(r.vec_id)
    assert dict(found) == brute_force(rows, [i for i, _ in rows])
    alone = vectors.where("vec_id = 1")
    assert ann.search(ann.index(alone), alone).count() == 0
    assert ann.search(ann.index(vectors.limit(0)), vectors).count() == 0


def test_pipeline_keeps_clean_documents_once_at_least(spark):
    # Made-up texts: one copy, one without letters, one with a made-up password.
    base = ["the quick brown fox jumps over the lazy dog number %d again and again %d" % (i, i * i) for i in range(30)]
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(base)]
    rows += [(90, base[4], "en", "s1", 1), (91, "12 34", "en", "s1", 5), (92, None, None, None, None)]
    rows += [(93, "my login has password=abc123xyz in it for all to see", None, "s2", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    kept = {r.doc_id: r for r in docs.collect()}
    assert set(kept) == {*range(30), 93}
    assert "[secret]" in kept[93].text and kept[93].lang == "en" and kept[93].n_chars == len(kept[93].text)
    encoded = corpus_pipeline.encode_pieces(spark, docs, "")
    assert {r.text for r in encoded.collect()} == {r.text for r in kept.values()}


def test_pipeline_stages_take_empty_and_repeated_rows(spark):
    schema = "doc_id long, text string, lang string, source string, n_chars long, component_id string"
    docs = spark.createDataFrame([(1, "same text here", None, None, None, "x")] * 3 + [(None, "other words", None, None, 1, "y")], schema)
    assert corpus_pipeline.drop_near_duplicates(spark, docs, "").count() == 2
    assert corpus_pipeline.identify_language(spark, docs, "").count() == 4
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0


def test_languages_are_found_in_one_pass(spark):
    # Made-up texts.
    docs = spark.createDataFrame([(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", None)], "doc_id long, text string, lang string")
    found = corpus_pipeline.identify_language(spark, docs, "")
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert found.count() == 2
