"""Source mixing: targets, balance, whole copies and reruns."""

import numpy as np

import corpus
from tidemark.llm import mixing


def test_targets_fill_up_to_the_limit():
    sizes, weights = np.array([10.0, 1000, 1000, 0]), np.array([5.0, 2, 1, 5])
    share = mixing.targets(sizes, weights, 1500)
    assert share[0] == 20 and share[3] == 0 and abs(share.sum() - 1500) < 1e-6
    assert abs(share[1] / share[2] - 2) < 1e-9


def test_flight_keeps_both_totals():
    rng = np.random.default_rng(0)
    sizes = np.r_[rng.integers(1, 1000, 500), [7] * 50]
    chances = np.full(550, 0.37)
    after = mixing.flight(sizes, chances, rng)
    assert ((after > 0) & (after < 1)).sum() <= 2
    assert abs(after.sum() - chances.sum()) < 1e-6 and abs(sizes @ after - sizes @ chances) < 1e-3


def test_draw_is_fair():
    taken = np.mean([mixing.flight(np.arange(1, 12), np.full(11, 0.4), np.random.default_rng(s)) for s in range(3000)], axis=0)
    assert np.abs(taken - 0.4).max() < 0.05


def test_mix(spark, monkeypatch):
    monkeypatch.setattr(mixing, "CHUNK_DOCUMENTS", 16)
    docs = corpus.documents(spark, 600)
    rows = mixing.mix(docs).collect()
    assert len(rows) == docs.count()
    total = sum(r.size for r in rows)
    by_source = {}
    for r in rows:
        assert 0 <= r.copies <= 2 and (r.size or not r.copies)
        taken, size = by_source.get(r.source, (0, r))
        by_source[r.source] = taken + r.copies * r.size, r
    assert abs(sum(r.target for _, r in by_source.values()) - 1.5 * total) < 1e-6
    longest = {s: max(r.size for r in rows if r.source == s) for s in by_source}
    for source, (taken, r) in by_source.items():
        assert r.target <= 2 * r.source_size
        assert abs(taken - r.target) <= longest[source]
    again = mixing.mix(docs.repartition(3)).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))
    assert mixing.mix(corpus.empty(spark)).count() == 0
