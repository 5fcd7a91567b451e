"""Encoding, packing, length counts and training order against plain Python."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus
from tidemark.llm import encode, packing, token_counts, training_order


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(encode.vocabulary_path())


def ids_of(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [encode.END_ID]


def test_encoder_equals_tokenizers(tokenizer):
    with open(encode.vocabulary_path(), encoding="utf-8") as f:
        encoder = encode.encoder_of(f.read())
    texts = [r[1] for r in corpus.ODD] + [chr(i) + "x " + chr(i) * 2 for i in range(0x250)] + [
        "I'll we're don't 'S it'S '''s", "a1b22c333", "<|endoftext|> <|startoftext|>", "hello <|startoftext|> world", "a<|EndOfText|>b", "x <|endoftext|>é", "é   x\x0by\x0cz", "$$$--- ##"]
    for text, ids in zip(texts, encoder.encode(pa.array(texts, pa.string())), strict=True):
        assert ids.tolist() == ids_of(tokenizer, text)[:-1], repr(text)


def test_packing_round_trip(spark, tokenizer):
    docs = corpus.documents(spark)
    rows = packing.pack(docs, window=64).collect()
    want = sorted((str(r.doc_id), ids_of(tokenizer, r.text)) for r in docs.collect())
    line = sorted(rows, key=lambda r: (r.sequence_id, r.offset))
    tokens, documents, end = [], [], 0
    for r in line:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0 and r.sequence_id * 64 + r.offset == len(tokens)
        assert r.offset + r.length <= 64
        if r.start == 0:
            documents.append((str(r.doc_id), []))
        assert len(documents[-1][1]) == r.start
        documents[-1][1].extend(ids)
        tokens.extend(ids)
    assert sorted(documents) == want
    assert packing.pack(corpus.empty(spark)).count() == 0


def test_length_histogram(spark, tokenizer):
    docs = corpus.documents(spark)
    sizes = sorted(len(ids_of(tokenizer, r.text)) for r in docs.collect())
    histogram = token_counts.length_histogram(encode.encoded_lengths(docs)).cache()
    rows = histogram.collect()
    assert sorted(r.n_tokens for r in rows) == sorted(set(sizes))
    for r in rows:
        assert r.documents == sizes.count(r.n_tokens)
        assert r.longer_documents == sum(s > r.n_tokens for s in sizes)
        assert r.tokens_within == sum(s for s in sizes if s <= r.n_tokens)
        assert r.truncated_tokens == sum(min(s, r.n_tokens) for s in sizes)
        assert r.total_tokens == sum(sizes)
    assert token_counts.truncated_total(histogram, 37).first()[0] == sum(min(s, 37) for s in sizes)
    assert token_counts.length_quantile(histogram, 0.5).first()[0] == sizes[(len(sizes) + 1) // 2 - 1]
    histogram.unpersist()
    assert token_counts.length_histogram(encode.encoded_lengths(corpus.empty(spark))).count() == 0


@pytest.mark.parametrize("n", [1, 2, 3, 5, 64, 65, 1000, 4097])
def test_slots_are_a_permutation(n):
    slots = training_order.feistel_slots(np.arange(n), n, key=3)
    assert sorted(slots.tolist()) == list(range(n))
    if n > 60:
        assert (slots != training_order.feistel_slots(np.arange(n), n, key=4)).any()
        assert abs(np.corrcoef(np.arange(n), slots)[0, 1]) < 0.35


@pytest.mark.parametrize("width, tasks", [(2, 10**6), (4, 3)])
def test_training_shards_round_trip(spark, scratch, monkeypatch, width, tasks):
    monkeypatch.setattr(training_order, "SHARD_TASKS", tasks)
    pieces = packing.pack(corpus.documents(spark), window=64)
    if width == 4:  # ids beyond 65,535
        wide = F.udf(lambda ids: (np.frombuffer(ids, "<u4") + 70_000).astype("<u4").tobytes(), "binary")
        pieces = pieces.withColumn("ids", wide("ids"))
        with pytest.raises(Exception, match="needs more than 2 bytes"):
            training_order.write_in_training_order(pieces, scratch + "/narrow", 9, 64, 10, width=2)
    pieces = pieces.cache()
    whole = {}
    for r in sorted(pieces.collect(), key=lambda r: (r.sequence_id, r.offset)):
        whole[r.sequence_id] = whole.get(r.sequence_id, b"") + r.ids
    index = training_order.write_in_training_order(pieces, scratch, key=9, sequence_tokens=64, shard_sequences=10, width=width).collect()
    assert sorted(r.slot for r in index) == list(range(len(whole)))
    read = list(training_order.read_slots(scratch, 0, len(whole), 64, 10, width))
    for r in index:
        ids = np.frombuffer(whole[r.sequence_id], "<u4").astype(f"<u{width}").tobytes()
        assert (r.n_tokens, r.ids_crc32) == (len(ids) // width, zlib.crc32(ids))
        assert (r.shard, r.byte_offset) == (r.slot // 10, r.slot % 10 * 64 * width)
        assert read[r.slot].tobytes() == ids.ljust(64 * width, b"\0")
    assert [x.tolist() for x in training_order.read_slots(scratch, 7, 9, 64, 10, width)] == [x.tolist() for x in read[7:16]]
    assert all(name.startswith("shard-") for name in os.listdir(scratch) if not name.startswith((".", "narrow")))
    pieces.unpersist()


def test_training_order_of_nothing(spark, scratch):
    assert training_order.write_in_training_order(packing.pack(corpus.empty(spark)), scratch, key=1).count() == 0
