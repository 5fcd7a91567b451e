"""Language model: exact base score, filter levels, and parts of a filter."""

import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus
from tidemark.llm import language_model as lm


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def test_scores(spark, monkeypatch):
    monkeypatch.setattr(lm, "FREQUENT", 0.004)  # some words are looked up, the others joined
    docs = corpus.documents(spark, extra=[corpus.row(7000, "unheard-of words only"), corpus.row(7001, corpus.prose(3, 26))])
    training = F.coalesce(F.col("doc_id") < 7000, F.lit(False))
    rows = lm.score(docs, training).collect()
    texts = {(r.doc_id, r.text) for r in docs.collect()}
    counts = Counter(t for r in docs.where(training).collect() for t in tokens(r.text))
    n, v = sum(counts.values()), len(counts)
    want = {}
    for i, text in texts:
        own = tokens(text)
        base = sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in own)
        want.setdefault(i, []).append((len(own), sum(counts[t] > 0 for t in own), base))
    assert len(rows) == docs.count()
    for r in rows:
        assert r.train_tokens == n and r.score < 0
        assert any((r.n_tokens, r.n_known) == x[:2] and abs(r.base_score - x[2]) < 1e-6 for x in want[r.doc_id])
    by_id = {r.doc_id: r for r in rows}
    assert by_id[7001].score / by_id[7001].n_tokens > by_id[7000].score / by_id[7000].n_tokens

    monkeypatch.setattr(lm, "FILTER_BYTES", 2000)  # many parts, the same scores
    parts = lm.score(docs, training).collect()
    key = lambda r: (str(r.doc_id), r.n_tokens, round(r.score, 6), round(r.base_score, 6))
    assert sorted(map(key, parts)) == sorted(map(key, rows))


def test_levels_are_never_too_low():
    rng = np.random.default_rng(0)
    grams = np.unique(rng.integers(0, 1 << 63, 20000, np.int64).astype(np.uint64))
    counts = np.minimum(rng.zipf(1.5, len(grams)), 10**6)
    data = lm.segment(grams, counts)
    held = lm.Filter(data, np.zeros(2, np.int64), np.full(2, 8 * len(data)))
    assert (held.levels(grams) >= lm.levels_of(counts)).all()
    assert (held.levels(grams) == lm.levels_of(counts)).mean() > 0.95
    others = rng.integers(0, 1 << 63, 20000, np.int64).astype(np.uint64)
    assert (held.levels(others) > 0).mean() < 0.03
    levels = lm.levels_of(counts)
    assert (lm.LEAST_OF[levels] <= counts).all() and (counts <= lm.MOST_OF[levels]).all()
    assert (lm.MOST_OF[levels] < 1.5 * np.maximum(lm.LEAST_OF[levels], 1)).all()


def test_chances_after_any_word_add_up_to_at_most_one():
    # Words seen 5 times before 5 different words, and others with uneven followers.
    rng = np.random.default_rng(1)
    followers = np.where(rng.random((60, 60)) < 0.2, rng.zipf(1.6, (60, 60)).clip(0, 500), 0)
    followers[0] = followers[:, 0] = np.arange(60) < 5
    followers = np.triu(followers) + np.triu(followers, 1).T  # as often behind a word as before one
    counts = np.maximum(followers.sum(axis=0), 1)
    totals = lm.Totals(int(counts.sum()), 60, 0.2, 10, np.zeros(0), np.zeros(0))
    own, both = lm.levels_of(counts), np.where(followers > 0, lm.levels_of(followers), 0)
    for v in range(60):
        logs = [lm.log_probabilities(totals, np.array([own[v], own[w]]), np.array([0, both[v, w]]), np.array([0]))[1] for w in range(60)]
        assert 0.3 < (10 ** np.array(logs)).sum() <= 1


def test_nothing_to_learn_from(spark):
    row = lm.score(corpus.documents(spark, 3), F.lit(False)).first()
    assert row.n_known == 0 and row.train_tokens == 0 and row.base_score == 0
    assert lm.score(corpus.empty(spark), F.lit(True)).count() == 0
