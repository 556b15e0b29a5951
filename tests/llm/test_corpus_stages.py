"""What each stage of the corpus pipeline keeps, on invented rows with null and shared ids."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
LONG = " ".join(f"w{k}" for k in range(100))
ITEM = "how many hours does the slow train need from Berlin to reach the small town of Essen if it covers 80 km each hour"


def rows(spark, texts):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in texts], DOCS)


def left(stage, spark, docs, folder=""):
    kept = stage(spark, docs, folder)
    assert kept.columns[:5] == docs.columns
    return sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)


def test_one_of_each_group_stays_and_other_texts_under_its_id(spark):
    near = LONG.replace("w99", "other")
    texts = [(1, LONG), (2, near), (2, "a text of its own"), (None, LONG), (None, "another text"), (3, None), (4, ""), (5, "twice"), (5, "twice")]
    kept = left(corpus_pipeline.drop_near_duplicates, spark, rows(spark, texts))
    assert sum(t in (LONG, near) for _, t in kept) == 1
    rest = [x for x in kept if x[1] not in (LONG, near)]
    assert rest == sorted([(2, "a text of its own"), (None, "another text"), (3, None), (4, ""), (5, "twice")], key=str)


def test_documents_with_benchmark_items_go_and_others_under_their_ids_stay(spark, tmp_path):
    spark.createDataFrame([(7, ITEM)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    texts = [(1, f"So {ITEM} then"), (1, "clean"), (None, ITEM.replace("80", "95")), (None, "clean too"), (2, None)]
    kept = left(corpus_pipeline.drop_benchmark_leaks, spark, rows(spark, texts), str(tmp_path))
    assert kept == sorted([(1, "clean"), (None, "clean too"), (2, None)], key=str)


def test_secrets_are_masked_and_documents_stay(spark):
    made_up = "AKIA" + "ABCDEFGH12345678"
    kept = left(corpus_pipeline.hide_secrets, spark, rows(spark, [(1, f"key {made_up} end"), (2, None), (3, "plain")]))
    assert kept == [(1, "key [secret] end"), (2, None), (3, "plain")]


def test_toxic_documents_go_and_clean_ones_stay(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    kept = corpus_pipeline.drop_toxic(spark, docs, folder).select("doc_id")
    toxic = {r.toxic: r.n for r in labels.join(kept, "doc_id").groupBy("toxic").agg({"*": "count"}).toDF("toxic", "n").collect()}
    total = {r.toxic: r.n for r in labels.groupBy("toxic").agg({"*": "count"}).toDF("toxic", "n").collect()}
    assert toxic[0] / total[0] > 0.95
    assert toxic.get(1, 0) / total[1] < 0.4


@pytest.mark.parametrize("texts", [[], [(1, "a b"), (None, None)]])
def test_mixing_adds_the_training_position(spark, texts):
    mixed = corpus_pipeline.mix_sources(spark, rows(spark, texts), "")
    assert mixed.columns[-1] == "training_position"
    assert {r.doc_id for r in mixed.collect()} <= {i for i, _ in texts}
