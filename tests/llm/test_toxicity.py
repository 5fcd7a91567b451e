"""Toxicity: exact neighbours, held-out accuracy and odd rows."""

import random

import numpy as np
import pytest

import corpus
from tidemark.llm import toxicity as T

#: Made-up insults for the test.
RUDE = ["grumbol", "snarkling", "fizzwit", "dolthead"]


def labelled(spark, n=700):
    rng, rows, labels = random.Random(2), [], []
    for i in range(n):
        toxic = i % 5 == 0
        words = corpus.prose(i, 20 + i % 50).split()
        for _ in range(3 if toxic else 0):
            words.insert(rng.randrange(len(words)), rng.choice(RUDE))
        rows.append(corpus.row(i, " ".join(words)))
        labels.append((i, int(toxic)))
    # Odd labels, made up: repeated, of unknown documents, without id or value, out of range.
    labels += [labels[0], (10**9, 1), (None, 1), (3, None), (7, 5)]
    return spark.createDataFrame([*rows, *corpus.ODD], corpus.SCHEMA).repartition(4), spark.createDataFrame(labels, "doc_id long, toxic int")


def test_held_out_texts(spark):
    docs, labels = labelled(spark)
    got = T.score(docs, labels.where("doc_id is null or doc_id % 4 > 0")).collect()
    assert len(got) == docs.count()
    assert all(0 <= r.score <= 1 for r in got)
    held_out = [r for r in got if r.doc_id is not None and r.doc_id < 700 and r.doc_id % 4 == 0]
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 5 == 0) for r in held_out]) > 0.97
    assert all(len(r.nearest) == T.EVIDENCE for r in held_out if r.score > 0.5)
    plain = {r.score for r in got if r.doc_id in (900, 901, 902, 903)}
    assert len(plain) == 1 and plain.pop() < 0.1
    assert len({r.score for r in got if r.doc_id == 906}) == 1


def test_nothing_to_learn_from(spark):
    docs, labels = labelled(spark, 20)
    assert {r.score for r in T.score(docs, labels.limit(0)).collect()} == {0.0}
    assert T.score(corpus.empty(spark), labels).count() == 0
    both = docs.withColumnRenamed("lang", "toxic").withColumnRenamed("source", "places")
    assert T.score(both, labels).count() == docs.count()


@pytest.mark.parametrize("k", [1, 25, 5000])
def test_neighbours_are_exact(k):
    rng = np.random.default_rng(k)
    idf = rng.uniform(1, 6, 300)
    rows = []
    for i in range(2000):
        places = np.unique(rng.zipf(1.3, rng.integers(0, 12)) % 300)
        rows.append({"id": i, "toxic": int(rng.random() < 0.2), "places": places.tolist(), "counts": rng.integers(1, 5, len(places)).tolist()})
    known = T.index(rows, idf, {0: 1.0, 1: 1.0})
    dense = np.zeros((len(known.ids), 300))
    for at, i in enumerate(known.ids):
        dense[at, rows[i]["places"]] = T.weights(np.array(rows[i]["places"]), np.array(rows[i]["counts"]), idf)
    for _ in range(100):
        places = np.unique(rng.integers(0, 300, 6))
        values = T.weights(places, rng.integers(1, 4, len(places)), idf)
        want = np.sort(dense[:, places] @ values)[::-1][:k]
        near, cosines = known.nearest(places, values, k)
        assert np.allclose(cosines, want[want > 0]) and np.allclose(dense[near][:, places] @ values, cosines)
