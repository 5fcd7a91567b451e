"""SimHash fingerprints and components against all pairs in plain Python."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

import corpus
from tidemark.llm import common, near_duplicates


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    ones = Counter(b for s in shingles for h in [xxhash.xxh64_intdigest(s.encode(), 42)] for b in range(64) if h >> b & 1)
    return sum(1 << b for b in range(64) if 2 * ones[b] > len(shingles))


def plain_components(nodes, max_bits):
    nodes, root = sorted(nodes), {}
    for n in nodes:
        root.setdefault(n, n)
        for m in nodes:
            if m < n and (m ^ n).bit_count() <= max_bits:
                a, b = sorted((root[m], root[n]))
                root = {k: a if v == b else v for k, v in root.items()}
    return root


def test_documents(spark):
    near = corpus.prose(1, 400)
    extra = [corpus.row(2000 + i, near.replace("garden", "gardenia", i), source="x") for i in range(12)]
    docs = corpus.documents(spark, extra=extra)
    found = near_duplicates.near_duplicates(docs).collect()
    texts = {(r.doc_id, plain_simhash(r.text)) for r in docs.collect()}
    assert {(r.doc_id, r.fingerprint % (1 << 64)) for r in found} == texts
    assert len(found) == docs.count()
    root = plain_components({f for _, f in texts}, 2)
    least = {}
    for i, f in texts:
        if i is not None:
            least[root[f]] = min(i, least.get(root[f], i))
    assert all(r.component_id == least.get(root[r.fingerprint % (1 << 64)]) for r in found)
    assert near_duplicates.near_duplicates(corpus.empty(spark)).count() == 0


@pytest.mark.parametrize("max_bits", [0, 1, 2])
def test_chains_and_large_groups(spark, max_bits):
    rng = random.Random(max_bits)
    nodes = {rng.getrandbits(64) for _ in range(100)}
    for start in list(nodes)[:5]:  # chains of small steps
        for _ in range(40):
            start ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 3)))
            nodes.add(start)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    prints = spark.createDataFrame([(signed(n),) for n in nodes], "fingerprint long")
    got = {r.node % (1 << 64): r.root % (1 << 64) for r in near_duplicates.components(near_duplicates.links(prints, max_bits)).collect()}
    groups, want = {}, {}
    for n, r in plain_components(nodes, max_bits).items():
        want.setdefault(r, set()).add(n)
        groups.setdefault(got.get(n, n), set()).add(n)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, want.values()))


def test_bit_planes_count_differences():
    values = np.random.default_rng(0).integers(0, 1 << 16, 500)
    values[1::2] = values[::2] ^ (1 << np.arange(250) % 16)
    planes = [near_duplicates.as_bits(values >> b & 1) for b in range(16)]
    for shift, bits in ((1, 0), (1, 1), (3, 2)):
        alive = (1 << (500 - shift)) - 1
        got = near_duplicates.close_pairs(planes, shift, alive, bits)
        assert [got >> i & 1 for i in range(500 - shift)] == [int((values[i] ^ values[i + shift]).bit_count() <= bits) for i in range(500 - shift)]


def test_long_texts_in_segments(monkeypatch):
    text = corpus.prose(8, 3000).encode()
    whole = near_duplicates.simhash(text)
    monkeypatch.setattr(common, "SEGMENT_BYTES", 50)
    assert near_duplicates.simhash(text) == whole
