"""Licence notices against a plain search."""

import random
import re

import corpus
from tidemark.llm import licences
from tidemark.llm.licence_texts import BSD_3, ISC, LICENCE_TEXTS, MIT

LINES = [  # invented notices
    "Released under the MIT License.", "under THE mit-license under the MIT license", "Apache License, Version 2.0",
    "apache license version", "CC BY-NC 4.0 cc by nc", "GNU General Public License, version 3.", "license mit the under",
    "the mit license", "mit license version 2 apache license version 2", "x" * 50 + " cc by nc", "ÉCC BY NC",
]


def test_scan_equals_plain_search(spark, scratch):
    extra = [corpus.row(1000 + i, f"{corpus.prose(i, i)}\n{line}" * (1 + i % 3)) for i, line in enumerate(LINES)]
    docs = corpus.documents(spark, extra=extra)
    docs.write.parquet(f"{scratch}/documents.parquet")
    found = licences.licence_scan(spark, scratch).collect()
    texts = {r.doc_id: r.text for r in docs.collect() if r.doc_id is not None}
    assert len(found) == docs.count()
    for r in found:
        if r.doc_id is None:
            continue
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        hits = [(i, label) for phrase, label in licences.PHRASES.items() for i in range(len(words))
                if words[i : i + len(phrase.split())] == phrase.split()]
        assert (r.n_words, r.n_base) == (len(words), len(hits))
        assert r.first_word == min((i for i, _ in hits), default=None)
        assert r.last_word == max((i for i, _ in hits), default=None)
        assert r.base_labels == ",".join(sorted({label for _, label in hits}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
        assert 0 <= r.score <= 1 and (r.score > 0) == (r.labels != "")
    by_id = {r.doc_id: r for r in found}
    assert by_id[1000].score == 1 and by_id[1005].labels == "gpl-3" and by_id[1007].labels == "mit"


def test_file_headers(spark):
    header = """
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU {} as published by
 * the Free Software Foundation, {} of the License, or
 * (at your option) any later version."""
    cases = [
        ("General Public License", "either version 3", "gpl-3"), ("General Public License", "either version 2", "gpl-2"),
        ("General Public License", "version 2", "gpl-2"), ("Lesser General Public License", "either version 3", "lgpl-3"),
        ("Lesser General Public License", "either\n * version 2.1", "lgpl-2.1"),
        ("Library General Public License", "either version 2", "lgpl-2"), ("Affero General Public License", "either version 3", "agpl-3"),
    ]
    docs = spark.createDataFrame([corpus.row(i, header.format(name, version)) for i, (name, version, _) in enumerate(cases)], corpus.SCHEMA)
    found = {r.doc_id: [(m.label, m.score) for m in r.matches] for r in licences.find_licences(docs).collect()}
    assert found == {i: [(label, 1)] for i, (_, _, label) in enumerate(cases)}


def changed(text, seed):
    """A licence text with a few words left out, doubled or exchanged, or cut short."""
    rng, words = random.Random(seed), text.split()
    for _ in range(seed % 5):
        i = rng.randrange(len(words))
        words[i : i + rng.randrange(3)] = rng.choice([[], [words[i]] * 2, ["Example", "Ltd"]])
    return " ".join(words[: rng.choice([len(words), len(words) // 2])])


def brute_force(texts, looked_for):
    """The same rule by trying every template at every place of every text."""
    words = [licences.plain_words(t) for t in texts]
    holding = lambda w: sum(w in set(x) for x in words)
    weight = {w: -(1 + holding(w)) for t in looked_for for w in t.words}
    results = []
    for text in words:
        found = {}
        for number, t in enumerate(looked_for):
            if not all(w in text for k in t.keys for w in k):
                continue
            rare = sorted((w for w in t.places() if w in text), key=lambda w: (-weight[w], w))[: t.looked_up]
            drift = licences.DRIFT if t.whole else 0
            for begin in range(-len(t.words), len(text)):
                at = lambda i: text[begin + i] if 0 <= begin + i < len(text) else None
                if sum(any(at(i) == w for i in t.places()[w]) for w in rare) < t.agreeing:
                    continue
                starts = [next((s for s in range(max(0, begin + p - drift), begin + p + drift + 1) if text[s : s + len(k)] == k), None)
                          for p, k in zip(t.key_starts, t.keys)]
                if None not in starts:
                    score = sum(at(i) == w for i, w in enumerate(t.words)) / len(t.words)
                    found[number, starts[0]] = max(score, found.get((number, starts[0]), 0))
        results.append(found)
    return results


def test_matches_equal_brute_force(spark):
    texts = [f"{corpus.prose(i, i)} {changed(text, i)} {corpus.prose(i, 5)}" for i, text in enumerate([t for _, t, _ in LICENCE_TEXTS] * 6)]
    texts += [f"{line} {corpus.prose(i, i)} {line}" for i, line in enumerate(LINES)] + ["", MIT + ISC + MIT, "the mit license " * 500]
    docs = spark.createDataFrame([corpus.row(i, t) for i, t in enumerate(texts)], corpus.SCHEMA)
    found = {r.doc_id: {(m.template, m.start): m.score for m in r.matches} for r in licences.find_licences(docs).collect()}
    want = brute_force(texts, licences.templates())
    assert [found[i] for i in range(len(texts))] == want
    assert sum(map(len, want)) > 500


def test_whole_licence_texts(spark):
    texts = [f"Copyright 2020 Jo Doe\n{text}" for _, text, _ in LICENCE_TEXTS]
    texts.append(BSD_3.replace("the copyright holder nor", "Example Widgets and Gadgets Limited of Exampleton nor"))  # an invented name
    docs = spark.createDataFrame([corpus.row(i, t) for i, t in enumerate(texts)], corpus.SCHEMA)
    found = {r.doc_id: {m.label: m.score for m in r.matches if m.score > 0.3} for r in licences.find_licences(docs).collect()}
    for i, (label, _, _) in enumerate(LICENCE_TEXTS):
        assert found[i][label] == 1 and {name.split("-3")[0] for name in found[i]} == {label.split("-3")[0]}
    assert 0.3 < found[len(texts) - 1]["bsd-3"] < 1


def test_no_documents(spark):
    assert licences.find_licences(corpus.empty(spark)).count() == 0


def test_only_native_operators(spark):
    plan = licences.find_licences(corpus.documents(spark))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan.split("Scan")[0].replace("Exchange RoundRobin", "")
