"""Runs against a search of every period."""

import random

import corpus
from tidemark.llm import periodic_runs as P


def every_run(words, least_words=6, least_periods=4):
    found = []
    for q in range(1, len(words) // least_periods + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            n = end + q - start
            part = words[start : end + q]
            smallest = all(any(part[i] != part[i + d] for i in range(n - d)) for d in range(1, q))
            if end > start and n >= max(least_words, least_periods * q) and smallest:
                found.append((start, n, q))
            start = max(end, start) + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def texts():
    """Invented word lists with a repeated part, some of them damaged."""
    rng = random.Random(4)
    for _ in range(1500):
        n, letters = rng.randrange(80), rng.choice([1, 2, 3, 5, 30])
        words = [f"w{rng.randrange(letters)}" for _ in range(n)]
        if n and rng.random() < 0.7:
            a = rng.randrange(n)
            p = 1 + (n - a) // (3 + rng.randrange(8))
            words = words[:a] + [words[a + i % p] for i in range(n - a)]
            for _ in range(rng.randrange(3)):
                words[rng.randrange(n)] = "other"
        yield words


def test_runs_match_a_full_search():
    for words in texts():
        want = every_run(words)
        assert P.text_runs(words) == want
        assert P.runs_of(words) == want
        if len(words) < 40:
            assert P.text_runs(words, 4, 3) == every_run(words, 4, 3)


def test_documents(spark):
    extra = [corpus.row(7000 + i, "\n".join(words)) for i, words in zip(range(50), texts())]
    extra += [corpus.row(7100, "x y " * 40000), corpus.row(7101, "A a A a A a A a")]
    docs = corpus.documents(spark, extra=extra).where("coalesce(doc_id, 0) != 907")
    got = P.periodic_runs(docs).collect()
    assert len(got) == docs.count()
    want = {}
    for r in docs.collect():
        words = (r.text or "").encode().split()
        runs = every_run(words) if r.doc_id != 7100 else [(0, 80000, 2)]
        dropped = {i for start, n, q in runs for i in range(start + q, start + n)}
        want.setdefault(r.doc_id, []).append((runs, b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()))
    for r in got:
        assert ([tuple(x) for x in r.runs], r.collapsed_text) in want[r.doc_id]
    assert P.periodic_runs(corpus.empty(spark)).count() == 0
