"""Paragraph fingerprints: order, insertion, deletion and likeness."""

import random

from pyspark.sql import functions as F

import corpus
from tidemark.llm import fingerprints
from tidemark.llm.fingerprints import Fingerprint, fingerprint, likeness


def test_sums_of_paragraphs():
    parts = [corpus.prose(i, 30 + i) for i in range(20)] + ["", "x", "x"]
    whole = Fingerprint("\n".join(parts))
    random.Random(1).shuffle(parts)
    assert str(Fingerprint("\n".join(parts))) == str(whole)
    more = whole + Fingerprint("One more paragraph.")
    assert str(more) == str(Fingerprint("\n".join([*parts, "One more paragraph."])))
    assert str(more - Fingerprint("One more paragraph.")) == str(whole)
    assert str(Fingerprint("\n".join(parts[1:]))) != str(whole)
    assert str(Fingerprint("ab\nc")) != str(Fingerprint("a\nbc"))
    assert Fingerprint.parse(str(whole)).likeness(whole) == 1


def test_likeness_follows_shared_text():
    rng = random.Random(0)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(3000)]
    a, b = corpus.prose(1, 2000, words), corpus.prose(2, 2000, words)
    half = a[: len(a) // 2] + b[: len(a) // 2]
    assert abs(Fingerprint(a).likeness(Fingerprint(half)) - 0.5) < 0.15
    assert Fingerprint(a).likeness(Fingerprint(b)) < 0.3


def test_likeness_of_long_repetitive_texts():
    short, long = Fingerprint("ab" * 20000), Fingerprint("ab" * 40000)
    assert abs(long.likeness(short) - 0.8) < 0.01  # 2 * 40 * 20 / (40^2 + 20^2)
    assert Fingerprint.parse(str(long)).likeness(long + Fingerprint("one more")) > 0.99


def test_segments_change_nothing(monkeypatch):
    text = "\n".join(corpus.prose(i, 40) for i in range(50)) + "\n\n"
    whole = str(Fingerprint(text))
    for size in (1, 97, len(text)):
        monkeypatch.setattr(fingerprints, "SEGMENT_BYTES", size)
        assert str(Fingerprint(text)) == whole


def test_columns(spark):
    rows = corpus.documents(spark).withColumn("f", fingerprint("text")).withColumn("same", likeness("f", "f"))
    found = rows.collect()
    assert all(r.same == 1 and r.f == str(Fingerprint(r.text)) for r in found)
    assert len({r.f for r in found if r.doc_id in (900, 901)}) == 1
    assert corpus.empty(spark).select(fingerprint("text"), F.lit(1)).count() == 0
