"""Licence notices and whole licence texts, found through rare words and their places.

Templates are short notices and whole licence texts.  An index keeps where each
word stands in each template.  A text is compared only with templates whose key
phrases' words it all holds.  For each of these, the text's licence words with the
highest inverse document frequency over the whole corpus are looked up; every
place of such a word says where the template would begin, and several words must
agree.  The key phrases are then verified: in a notice at their exact place, in a
whole text up to ``DRIFT`` words from it, as names and dates differ in length.
Every step is a DataFrame expression on the document's own row; nothing is
shuffled but the document counts of the licence words.
"""

from __future__ import annotations

import json
import math
import re
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import documents
from tidemark.llm.licence_texts import LICENCE_TEXTS

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrase -> label: each place where the words stand consecutively counts.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: (label, notice, key phrase that must be there word for word).
NOTICES = [
    ("mit", "released under the mit license", "the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
     "permission is hereby granted free of charge"),
    ("apache-2", "licensed under the apache license version 2 0", "apache license version 2"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc-by", "licensed under cc by 4 0", "cc by 4 0"),
    ("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    ("gpl-2", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    ("lgpl-3", "licensed under the gnu lesser general public license version 3",
     "gnu lesser general public license version 3"),
    ("agpl-3", "licensed under the gnu affero general public license version 3",
     "gnu affero general public license version 3"),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "redistribution and use in source and binary forms"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose",
     "permission to use copy modify and or distribute this software"),
    ("unlicense", "this is free and unencumbered software released into the public domain",
     "free and unencumbered software"),
]

#: Licences whose file headers put the publisher between name and version: (label, name, version).
PUBLISHED = [
    ("gpl-2", "gnu general public license", "version 2"),
    ("gpl-3", "gnu general public license", "version 3"),
    ("lgpl-2", "gnu library general public license", "version 2"),
    ("lgpl-2.1", "gnu lesser general public license", "version 2 1"),
    ("lgpl-3", "gnu lesser general public license", "version 3"),
    ("agpl-3", "gnu affero general public license", "version 3"),
]
for _label, _name, _version in PUBLISHED:
    for _either in ("either ", ""):
        _key = f"{_name} as published by the free software foundation {_either}{_version}"
        NOTICES.append((_label, f"under the terms of the {_key} of the license", _key))


#: Most words between a key phrase and its place in a whole licence text.
DRIFT = 16


@dataclass(frozen=True)
class Template:
    """Words of a notice or a whole licence text, and key phrases that must be there."""

    label: str
    words: list[str]
    keys: list[list[str]]
    counted: bool = False
    whole: bool = False

    @property
    def looked_up(self) -> int:
        """How many of a text's rarest words are looked up."""
        return 12 if self.whole else 2

    @property
    def agreeing(self) -> int:
        """How many of these must agree on where the template begins."""
        return 3 if self.whole else min(2, len(set(self.keys[0])))

    @property
    def key_starts(self) -> list[int]:
        return [next(i for i in range(len(self.words)) if self.words[i : i + len(k)] == k) for k in self.keys]

    def places(self) -> dict[str, list[int]]:
        """Where each word stands that may be looked up: a notice may be cut down to its key phrase."""
        start, end = (0, len(self.words)) if self.whole else (self.key_starts[0], self.key_starts[0] + len(self.keys[0]))
        found: dict[str, list[int]] = {}
        for i in range(start, end):
            found.setdefault(self.words[i], []).append(i)
        return found


def plain_words(text: str) -> list[str]:
    return re.findall(WORD, text.lower())


def templates(
    phrases: dict[str, str] = PHRASES,
    notices: list[tuple[str, str, str]] = NOTICES,
    texts: list[tuple[str, str, list[str]]] = LICENCE_TEXTS,
) -> list[Template]:
    counted = [Template(label, text.split(), [text.split()], counted=True) for text, label in phrases.items()]
    short = [Template(label, notice.split(), [key.split()]) for label, notice, key in notices]
    return counted + short + [Template(label, plain_words(text), [k.split() for k in keys], whole=True) for label, text, keys in texts]


def text_words(text: str) -> Column:
    """The words of a whole text with A-Z in lower case; NULL has none."""
    lower = F.translate(F.coalesce(F.col(text).cast("string"), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))


def word_weights(words: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """Inverse document frequency of each licence word over all rows of ``words``.

    The result has one number per word of the notices, whatever the corpus."""
    known = F.array(*map(F.lit, vocabulary))
    found = words.select(F.explode(F.array_append(F.array_intersect("words", known), F.lit(""))).alias("word"))
    counts = {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}
    return {w: math.log((1 + counts.get("", 0)) / (1 + counts.get(w, 0))) for w in vocabulary}


INDEX = """array<struct<label: string, counted: boolean, drift: int, looked_up: int, agreeing: int, words: array<string>,
    keys: array<struct<start: int, words: array<string>>>, needed: array<string>,
    places: array<struct<word: string, at: array<int>>>>>"""


def template_index(looked_for: list[Template], weights: dict[str, float]) -> Column:
    """The templates with the places of their words, rarest word first."""
    rare_first = lambda words: sorted(set(words), key=lambda w: (-weights[w], w))
    rows = [
        {
            "label": t.label, "counted": t.counted, "drift": DRIFT if t.whole else 0, "looked_up": t.looked_up,
            "agreeing": t.agreeing, "words": t.words, "needed": rare_first(w for k in t.keys for w in k),
            "keys": [{"start": s, "words": k} for s, k in zip(t.key_starts, t.keys)],
            "places": [{"word": w, "at": t.places()[w]} for w in rare_first(t.places())],
        }
        for t in looked_for
    ]
    return F.from_json(F.lit(json.dumps(rows)), INDEX)


def find_licences(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", looked_for: list[Template] | None = None
) -> DataFrame:
    """Every licence notice and whole licence text in every text.

    One row per input row: ``doc_id``, ``n_words`` and ``matches``, an array of
    ``template`` (its number), ``start`` (the first key phrase's first word, from 0),
    ``score`` (the share of the template's words in place), ``label`` and ``counted``
    (from a counted phrase).  NULL, empty and wordless texts have no words and no
    matches.  Repeated rows are kept.
    """
    looked_for = looked_for or templates()
    words = docs.select(F.col(id_column).alias("doc_id"), text_words(text_column).alias("words"))
    vocabulary = sorted({w for t in looked_for for w in t.words})
    index = template_index(looked_for, word_weights(words, vocabulary))
    n, longest = len(looked_for), max(len(t.words) for t in looked_for)

    found = words.withColumn("known", F.array_intersect("words", F.array(*map(F.lit, vocabulary)))).withColumn("index", index)
    # The text's rarest words of each template that it may hold, with their places in the template.
    rare = """flatten(transform(
        filter(transform(index, (t, k) -> if(forall(t.needed, w -> array_contains(known, w)), k, null)), k -> k is not null),
        k -> transform(slice(filter(index[k].places, p -> array_contains(known, p.word)), 1, index[k].looked_up),
            p -> named_struct('template', k, 'word', p.word, 'at', p.at))))"""
    found = found.withColumn("rare", F.expr(rare)).withColumn("rare_words", F.expr("array_distinct(rare.word)"))
    # Where each template would begin, by every place of a rare word; template and place are one number.
    begins = f"""if(size(rare) = 0, array(), flatten(transform(
        filter(transform(words, (w, i) -> if(array_contains(rare_words, w), i, null)), i -> i is not null),
        i -> flatten(transform(filter(rare, r -> r.word = words[i]),
            r -> transform(r.at, p -> cast(i - p + {longest} as bigint) * {n} + r.template))))))"""
    agreed = f"""transform(array_distinct(begins),
        b -> named_struct('template', cast(b % {n} as int), 'begin', cast(b div {n} - {longest} as int)))"""
    agreed = f"""filter({agreed}, b -> size(filter(rare, r -> r.template = b.template
        and exists(r.at, p -> get(words, b.begin + p) <=> r.word))) >= index[b.template].agreeing)"""
    key_starts = """transform(index[b.template].keys, k -> get(filter(
        sequence(b.begin + k.start - index[b.template].drift, b.begin + k.start + index[b.template].drift),
        s -> if(s < 0, false, slice(words, greatest(s, 0) + 1, size(k.words)) = k.words)), 0))"""
    in_place = "size(filter(transform(index[b.template].words, (w, j) -> get(words, b.begin + j) <=> w), same -> same))"
    verified = f"""array_sort(transform(
        filter(transform(agreed, b -> named_struct('template', b.template, 'begin', b.begin, 'starts', {key_starts})),
            b -> forall(b.starts, s -> s is not null)),
        b -> named_struct('template', b.template, 'start', cast(b.starts[0] as bigint),
            'score', {in_place} / size(index[b.template].words), 'label', index[b.template].label, 'counted', index[b.template].counted)))"""
    # Words before and after an inserted name may both lead to one licence text: the better place stays.
    best = """filter(verified, (m, i) -> not (get(verified, i + 1).template <=> m.template and get(verified, i + 1).start <=> m.start))"""
    found = found.withColumn("begins", F.expr(begins)).withColumn("agreed", F.expr(agreed)).withColumn("verified", F.expr(verified))
    return found.select("doc_id", F.size("words").cast("long").alias("n_words"), F.expr(best).alias("matches"))


def licence_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licence labels of all documents, with the counted phrases' places."""
    labels = lambda matches: f"array_join(array_sort(array_distinct(transform({matches}, m -> m.label))), ',')"
    found = find_licences(documents(spark, root))
    return found.withColumn("counted", F.expr("filter(matches, m -> m.counted)")).select(
        "doc_id",
        "n_words",
        F.size("counted").cast("long").alias("n_base"),
        F.expr("array_min(transform(counted, m -> m.start))").alias("first_word"),
        F.expr("array_max(transform(counted, m -> m.start))").alias("last_word"),
        F.expr(labels("counted")).alias("base_labels"),
        F.expr(labels("matches")).alias("labels"),
        F.expr("coalesce(array_max(transform(matches, m -> m.score)), 0D)").alias("score"),
    )
