"""Token ids of whole texts with a word-level BPE vocabulary.

``WordEncoder`` returns exactly the ids of ``tokenizers.Tokenizer`` for a
vocabulary whose words end in ``</w>``.  Texts made of ASCII and Latin letters,
for which normalisation is plain lower-casing, take a vectorised route: Arrow
marks the end of each word and tiktoken merges the bytes with the same ranks.
Every other text goes through ``tokenizers`` itself.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOCABULARY = "word_bpe_49k.json"
END_ID = 2
WORD_END = "\x01"
#: Characters that normalisation only lower-cases, without the word-end mark.
PLAIN = r"^[\t\n\r -~\x{A1}-\x{12F}\x{131}-\x{24F}]*$"
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|\pL+|\pN|[^\s\pL\pN]+"


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the default vocabulary in the folder TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _byte_of() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for:
    printable Latin-1 characters mean themselves, U+0100 onwards the rest."""
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class WordEncoder:
    """Encodes Arrow string arrays; built once per Python worker from the vocabulary's text."""

    def __init__(self, vocabulary: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.general = Tokenizer.from_str(vocabulary)
        spec = json.loads(vocabulary)
        special = {t["id"] for t in spec["added_tokens"]}
        self.marks = [t["content"].lower() for t in spec["added_tokens"]]
        byte_of, ranks = _byte_of(), {}
        for piece, rank in spec["model"]["vocab"].items():
            if rank not in special:
                body = piece.removesuffix("</w>")
                ranks[bytes(byte_of[c] for c in body) + WORD_END.encode() * (body != piece)] = rank
        # The lone mark never stands alone after a word, but every byte needs a rank.
        self.fast = tiktoken.Encoding(
            "words", pat_str=rf"[^\s{WORD_END}]+{WORD_END}", mergeable_ranks=ranks, special_tokens={}
        )

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text as unsigned 32-bit integers; NULL counts as empty."""
        texts = pc.fill_null(texts, "")
        plain = pc.match_substring_regex(texts, PLAIN)
        for start in range(0, len(texts), 256):
            part, simple = texts.slice(start, 256), plain.slice(start, 256)
            lower = pc.utf8_lower(pc.if_else(simple, part, ""))
            for mark in self.marks:  # a special token in the text has an id of its own
                simple = pc.and_not(simple, pc.match_substring(lower, mark))
            marked = pc.replace_substring_regex(
                lower, pattern=WORDS, replacement="\\0" + WORD_END
            )
            for text, fast, raw in zip(marked, simple.to_pylist(), part):
                if fast:
                    yield self.fast.encode_to_numpy(text.as_py(), disallowed_special=())
                else:
                    yield np.array(self.general.encode(raw.as_py(), add_special_tokens=False).ids, np.uint32)


@lru_cache(maxsize=2)
def encoder_of(vocabulary: str) -> WordEncoder:
    """The worker's encoder for a vocabulary, kept between tasks."""
    return WordEncoder(vocabulary)


def id_bytes(path: str | None = None) -> int:
    """Bytes that hold any id of the vocabulary: 2 or 4."""
    with open(vocabulary_path(path), encoding="utf-8") as f:
        spec = json.load(f)
    return 2 if max(*spec["model"]["vocab"].values(), *(t["id"] for t in spec["added_tokens"])) < 1 << 16 else 4


def broadcast_vocabulary(docs: DataFrame, path: str | None = None):
    """The vocabulary file (a few MB, fixed) for every worker, read once by the driver."""
    with open(vocabulary_path(path), encoding="utf-8") as f:
        text = f.read()
    return docs.sparkSession.sparkContext.broadcast(text)


def encoded_lengths(docs: DataFrame, text_column: str = "text", path: str | None = None, end: bool = True) -> DataFrame:
    """One row ``n_tokens`` per document: its encoded length, the end token included.

    NULL and empty texts have only the end token."""
    vocabulary = broadcast_vocabulary(docs, path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(vocabulary.value)
        for batch in batches:
            sizes = [len(ids) + end for ids in encoder.encode(batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array(sizes, pa.int64())], ["n_tokens"])

    return docs.select(F.col(text_column).cast("string")).mapInArrow(count, "n_tokens long")
