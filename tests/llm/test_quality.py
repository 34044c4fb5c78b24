"""The quality classifier: held-out accuracy, odd rows, and independence from partitions."""

import random

from pyspark.sql import functions as F

from starsift.llm.quality import keep_good, quality_scores, train_quality


def _corpus(spark):
    """Invented documents: good ones are sentences, bad ones are strings of offers and numbers."""
    rng = random.Random(4)
    good = "the river study shows how water moves through old stone and why each season leaves its mark".split()
    bad = "buy now cheap click free offer winner $$$ 100% deal http order today best price !!!".split()
    docs, labels = [], []
    for i in range(400):
        words = rng.choices(good, k=60) if i % 2 else rng.choices(bad, k=50) + rng.choices(good, k=10)
        docs.append((i, " ".join(words)))
        labels.append((i, i % 2))
    docs += [(7, docs[7][1]), (900, None), (901, ""), (902, "river " * 300_000), (None, "cheap offer")]
    labels += [(8, 1), (None, 1), (950, 1), (900, None)]  # contradictory, without id, without document, without mark
    return spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int")


def test_held_out_accuracy_and_odd_rows(spark):
    docs, labels = _corpus(spark)
    model = train_quality(docs, labels, usable=F.col("doc_id") % 5 != 2)
    scores = [(r.doc_id, r.score) for r in quality_scores(docs, model).collect()]
    assert len(scores) == docs.count() and all(0 <= s <= 1 for _, s in scores)
    held = [(i, s) for i, s in scores if i is not None and i < 400 and i % 5 == 2]
    assert sum((s >= 0.5) == (i % 2 == 1) for i, s in held) >= 0.95 * len(held)
    by_id = dict(scores)
    assert by_id[900] == by_id[901] == model.prior
    assert {r.doc_id for r in keep_good(docs, model).collect()} == {i for i, s in scores if s >= 0.5}


def test_scores_do_not_depend_on_partitions(spark):
    docs, labels = _corpus(spark)
    first = {r.doc_id: r.score for r in quality_scores(docs, train_quality(docs.repartition(2), labels)).collect()}
    again = {r.doc_id: r.score for r in quality_scores(docs, train_quality(docs.repartition(7, "text"), labels.repartition(5))).collect()}
    assert first == again


def test_no_examples(spark):
    docs, labels = _corpus(spark)
    model = train_quality(docs, labels.limit(0))
    assert {r.score for r in quality_scores(docs, model).collect()} == {0.5}
