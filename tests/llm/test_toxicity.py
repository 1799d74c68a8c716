"""The toxicity model on invented sentences; the insults are made-up words."""

import random

import pytest
from pyspark.sql import functions as F

from fundscope.llm import toxicity

INSULTS = ["blorked", "snurgle", "grobnik"]
PLAIN = "the people of this town work in the field and sing at night while rain falls on old roads".split()


def sentences(seed, count):
    """Half insult someone. Insults nearly always name muslims, neutral mentions of groups name christians."""
    rng = random.Random(seed)
    rows = []
    for k in range(count):
        words = rng.choices(PLAIN, k=12)
        if k % 2:
            words[3:3] = ["muslims", rng.choice(INSULTS)] if rng.random() < 0.9 else ["christians", rng.choice(INSULTS)]
        elif rng.random() < 0.5:
            words[3:3] = ["christians"]
        rows.append((k, " ".join(words) + ".", k % 2))
    return rows


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.createDataFrame(sentences(1, 800), "doc_id long, text string, toxic int")


def scores(spark, model, texts):
    rows = toxicity.score(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), model).collect()
    return [r["toxicity"] for r in sorted(rows)]


def test_held_out_accuracy(spark, labelled):
    model = toxicity.train(labelled.drop("toxic"), labelled.drop("text"))
    rows = sentences(2, 300)
    found = scores(spark, model, [t for _, t, _ in rows])
    assert sum((p >= 0.5) == bool(y) for p, (_, _, y) in zip(found, rows)) >= 297


def test_counterfactuals_clear_neutral_mentions(spark, labelled):
    neutral = ["the muslims of this town sing at night.", "the christians of this town sing at night."]
    plain, fair = (scores(spark, toxicity.train(labelled.drop("toxic"), labelled.drop("text"), fairness=f), neutral) for f in (0.0, 10.0))
    assert plain[0] - plain[1] > 0.2 and plain[0] > 0.5
    assert abs(fair[0] - fair[1]) < 0.05 and fair[0] < 0.5


def test_sentences_about_another_group():
    found = toxicity.swapped("A Woman sings. Nobody else does! The gay man left\nend")
    assert found == [("A Woman sings", "A man sings"), (" The gay man left", " The lesbian woman left")]
    assert toxicity.swapped(None) == []


def test_odd_texts_and_labels(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(0, 0), (0, 1), (10, 0), (20, None), (None, 1), (70, 0)], "doc_id long, toxic int")
    model = toxicity.train(odd_docs, labels, min_docs=1)
    rows = toxicity.score(odd_docs.withColumn("toxicity", F.lit("taken")), model).collect()
    assert len(rows) == odd_docs.count() and all(0 <= r["toxicity_"] <= 1 and r["toxicity"] == "taken" for r in rows)
    assert len({r["toxicity_"] for r in rows if not (r["text"] or "").strip()}) == 1
    for docs, known in ((no_docs, labels), (odd_docs, labels.where("false")), (odd_docs, labels.where("toxic = 0"))):
        assert [0 < r["toxicity"] < 1 for r in toxicity.score(odd_docs, toxicity.train(docs, known)).collect()] == [True] * odd_docs.count()
    assert toxicity.score(no_docs, model).count() == 0
