"""Phrases against plain counting, and the filters that hold their counts."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus
from tidemark.llm import collocations as C


def counted(rows, least):
    """(lang, phrase) -> (a, l, r, n, score, covered) from whole lists of words."""
    found, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in (1, 2, 3):
                found.update((lang, tuple(words[i : i + k])) for i in range(len(words) - k + 1))
    out = {}
    for (lang, phrase), a in found.items():
        if len(phrase) == 1 or a < least:
            continue
        cuts = [(10**6 * a * a // (found[lang, phrase[:k]] * found[lang, phrase[k:]]), k) for k in range(1, len(phrase))]
        score, k = min(cuts)
        longer = [b for (other, p), b in found.items() if other == lang and len(p) == 3 > len(phrase) and b >= least and phrase in (p[:2], p[1:])]
        covered = any(100 * b >= 50 * a for b in longer)
        out[lang, " ".join(phrase)] = (a, found[lang, phrase[:k]], found[lang, phrase[k:]], totals[lang], score, covered)
    return out


@pytest.mark.parametrize("block_words", [C.BLOCK_WORDS, 500])
def test_phrases_match_plain_counts(spark, monkeypatch, block_words):
    monkeypatch.setattr(C, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(C, "SHARD_PHRASES", 700)
    extra = [corpus.row(5000 + i, "São  Paulo\tcity; new york new york NEW York, Zürich", "pt") for i in range(12)]
    extra += [corpus.row(5100, "again " * 900, None), corpus.row(5101, "a b\n c d: e" * 30, "en")]
    docs = corpus.documents(spark, extra=extra)
    want = counted([(r.lang, r.text) for r in docs.collect()], 10)
    assert len(want) > 50 and any(w[5] for w in want.values())
    got = C.collocations(docs)
    assert {(r.lang, r.phrase): tuple(r[2:]) for r in got.collect()} == want

    best = C.strongest(got, 5).collect()
    for lang in {lang for lang, _ in want}:
        order = sorted((-s, -a, p.encode()) for (o, p), (a, _, _, _, s, c) in want.items() if o == lang and not c)[:5]
        assert [(-r.score, -r.a, r.phrase.encode()) for r in sorted(best, key=lambda r: r["rank"]) if r.lang == lang] == order


def test_nothing_to_find(spark):
    assert C.collocations(corpus.empty(spark)).count() == 0
    assert C.collocations(corpus.documents(spark, 1).where("text is null")).count() == 0
    twice = corpus.documents(spark, 0).where("doc_id = 906").withColumn("a", F.lit(1)).withColumn("word", F.lit(1))
    assert {r.phrase for r in C.collocations(twice, least=2).collect()} == {
        "twin text", "text here", "here today", "twin text here", "text here today"}


@pytest.mark.parametrize("width", [2, 20, 32])
@pytest.mark.parametrize("n_words", [2, 3])
def test_filters_lose_nothing(width, n_words):
    rng = np.random.default_rng(width)
    words = [rng.integers(0, 1 << min(width, 62), 5000, np.int64) for _ in range(n_words)]
    counts = rng.integers(1, 2000, 5000)
    left, right, total = C.summed(*C.packed(words, width), counts)
    half = n_words * width // 2
    back_left, back_right, back = C.entries_of(*C.filter_of(left, right, total, half, half), half, half)
    assert (back_left == left).all() and (back_right == right).all() and (back == total).all()
    want = Counter()
    for *phrase, n in zip(*words, counts):
        want[tuple(map(int, phrase))] += int(n)
    got = zip(*(w.tolist() for w in C.unpacked(left, right, n_words, width)))
    assert dict(zip(got, total.tolist())) == want
