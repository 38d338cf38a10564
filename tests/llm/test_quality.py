"""The additive model on made-up data and its held-out accuracy on labelled documents."""

import zlib

import numpy as np

from gridloss.llm import quality
from gridloss.llm.additive_model import fit
from gridloss.llm.quality import document_quality, good_documents, scored, train


def area(score, label):
    """Chance that a random positive scores higher than a random negative."""
    high, low = score[label == 1], score[label == 0]
    return (high[:, None] > low[None]).mean() + (high[:, None] == low[None]).mean() / 2


def test_single_features_and_interactions():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(6000, 5))
    label = (x[:, 0] ** 2 + 3 * (x[:, 1] * x[:, 2] > 0) + rng.normal(size=6000) * 0.3 > 2).astype(float)
    model = fit(x[:4000], label[:4000])
    assert (1, 2) in {(i, j) for i, j, _ in model.pairs}
    assert area(model.score(x[4000:]), label[4000:]) > 0.95
    assert area(fit(x[:4000], label[:4000], pairs=0).score(x[4000:]), label[4000:]) < 0.9


def test_held_out_documents(spark, sf01):
    rows = document_quality(spark, sf01).join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id", "left").toPandas()
    assert len(rows) == spark.read.parquet(f"{sf01}/documents.parquet").count()
    assert (rows.held_out == [zlib.crc32(str(d).encode()) % 4 == 2 for d in rows.doc_id]).all()
    assert rows.score.between(0, 1).all() and (rows.predicted == (rows.score >= 0.7)).all()
    test = rows[rows.held_out & rows.quality.notna()]
    assert area(test.score.to_numpy(), test.quality.to_numpy()) > 0.9


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, 1), (1, "", 2), (1, "", 2), (2, "a b " * 99999, 3)], "doc_id long, text string, score int")
    none = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    assert [r.score for r in scored(docs, train(docs, none)).collect()] == [0.5] * 4
    one = spark.createDataFrame([(i % 3, 1) for i in range(9)], "doc_id long, quality int")
    kept = good_documents(docs, one)
    assert kept.columns == docs.columns and kept.count() == 4
    assert good_documents(docs.limit(0), one).count() == 0


def test_each_label_brings_one_row(spark, monkeypatch):
    docs = spark.createDataFrame([(i if i < 40 else 3, "word " * (i + 1)) for i in range(400)], "doc_id long, text string").repartition(3)
    labels = spark.createDataFrame([(i % 40, i % 2) for i in range(80)], "doc_id long, quality int")
    seen = []
    monkeypatch.setattr(quality, "fit", lambda features, label: seen.append(len(features)) or fit(features, label))
    train(docs, labels)
    assert seen == [sum(zlib.crc32(str(i).encode()) % 4 != 2 for i in range(40))]
    assert zlib.crc32(b"3") % 4 != 2  # the repeated id is not held out
