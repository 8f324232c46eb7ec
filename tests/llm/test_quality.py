import os
import random

import numpy as np
from pyspark.sql import functions as F

from tablecare.llm import quality
from tablecare.llm.queries import quality_scores


def test_features_do_not_depend_on_how_a_text_is_cut(monkeypatch):
    text = " ".join(random.Random(1).choices(["one", "two!", "THREE", "é", "|"], k=500)).encode()
    whole = quality.features(text)
    monkeypatch.setattr(quality, "pieces", lambda t: t.replace(b" ", b" \0").split(b"\0"))
    cut = quality.features(text)
    assert (whole[0] == cut[0]).all() and np.allclose(whole[1], cut[1])


def test_learns_to_tell_good_texts_from_bad(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    # Made up: good texts are words, bad ones end each word with a sign or repeat one word.
    bad = [lambda: " ".join(word() + "%%" for _ in range(30)), lambda: " ".join([word()] * 30)]
    rows = [(i, rng.choice(bad)() if i % 5 == 0 else " ".join(word() for _ in range(30)), int(i % 5 != 0)) for i in range(600)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(3, None), (None, 1), (9999, 0)], "doc_id long, quality int")
    scored = quality.held_out_scores(docs, labels).filter("held_out").join(labels, "doc_id").filter("quality IS NOT NULL").collect()
    assert len(scored) > 80 and sum(r["predicted"] == r["quality"] for r in scored) >= 0.95 * len(scored)
    again = quality.held_out_scores(docs.repartition(3), labels.repartition(5)).collect()
    assert {r["doc_id"]: r["score"] for r in again}.items() >= {r["doc_id"]: r["score"] for r in scored}.items()


def test_odd_documents(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, quality int")
    got = quality.held_out_scores(odd_docs, labels).collect()
    assert len(got) == odd_docs.count() and all(0 <= r["score"] <= 1 for r in got)
    empty = {r["score"] for r in got if r["doc_id"] in (31, 32, 33)}
    assert len(empty) == 1
    assert quality.held_out_scores(no_docs, labels).isEmpty()
    assert {r["score"] for r in quality.held_out_scores(odd_docs, labels.limit(0)).collect()} == {0.5}


def test_held_out_accuracy_on_real_rows(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).select("doc_id", "quality")
    rows = quality_scores(spark, folder).filter("held_out").join(labels, "doc_id").agg(
        F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("right")).first()
    assert rows["right"] >= 0.9
