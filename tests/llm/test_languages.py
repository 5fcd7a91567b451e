"""Language by nearest centroid: held-out accuracy and odd rows."""

from pyspark.sql import functions as F

import corpus
from tidemark.llm import languages

#: Syllables of three invented languages.
SPEECH = {
    "aa": ["tion", "the", "ing", "and", "ver", "ly"],
    "bb": ["ung", "sch", "keit", "ein", "über", "ich"],
    "cc": ["ción", "mente", "los", "ñar", "que", "ado"],
}


def spoken(lang, seed, n):
    return corpus.prose(seed, n, [a + b for a in SPEECH[lang] for b in SPEECH[lang]])


def test_held_out_accuracy(spark):
    rows = [corpus.row(i, spoken(lang, i, 3 + i % 40), lang) for i in range(300) for lang in [sorted(SPEECH)[i % 3]]]
    docs = spark.createDataFrame([*rows, *[corpus.row(r[0], r[1], None) for r in corpus.ODD]], corpus.SCHEMA)
    model = languages.fit(docs, F.col("doc_id") % 5 != 0)
    assert set(model.languages) == set(SPEECH)
    found = languages.identify(docs.where("doc_id % 5 = 0 and doc_id < 900"), model).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.97 * len(found)
    assert sum(r.lang_rejected for r in found) <= 0.02 * len(found)
    odd = {r.doc_id: r for r in languages.identify(docs.where("doc_id >= 900"), model).collect()}
    for i in (900, 901, 902, 903):
        assert (odd[i].lang_pred, odd[i].lang_score, odd[i].lang_rejected) == ("und", 0, True)
    assert odd[905].lang_pred in SPEECH
    far = languages.identify(spark.createDataFrame([corpus.row(1, "日本語 漢字 かな 文字 言語")], corpus.SCHEMA), model).first()
    assert far.lang_rejected and far.lang_pred in SPEECH


def test_unlabelled_language_is_rejected_and_short_texts_stay(spark, monkeypatch):
    monkeypatch.setitem(SPEECH, "dd", ["tion", "ing", "ost", "und", "il", "am"])  # shares syllables with "aa"
    rows = [corpus.row(i, spoken(lang, i, 1 + i % 120), lang) for i in range(600) for lang in [sorted(SPEECH)[i % 4]]]
    docs = spark.createDataFrame(rows, corpus.SCHEMA)
    short = spark.createDataFrame([corpus.row(i, spoken("ab"[i % 2] * 2, 5000 + i, 2 + i % 4)) for i in range(200)], corpus.SCHEMA)
    model = languages.fit(docs, F.col("lang") != "dd")
    other = [r.lang_rejected for r in languages.identify(docs.where("lang = 'dd'"), model).collect()]
    assert sum(other) >= 0.95 * len(other)
    known = languages.identify(docs.where("lang <> 'dd'").unionByName(short), model)
    assert known.where("lang_rejected").count() <= 0.01 * known.count()


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([corpus.row(1, "some text", None)], corpus.SCHEMA)
    model = languages.fit(docs, F.lit(True))
    assert languages.identify(docs, model).first().lang_pred == "und"
    assert languages.identify(corpus.empty(spark), model).count() == 0


def test_long_texts_count_like_short_ones(monkeypatch):
    text = corpus.prose(3, 900)
    whole = languages.ngram_counts(text)
    monkeypatch.setattr(languages, "SEGMENT", 100)
    assert (languages.ngram_counts(text) == whole).all()


def test_a_language_of_equal_rows_is_learned(spark):
    german = "die straße führt über den hügel und durch den wald nach hause"
    rows = [corpus.row(1, german, "de")] * 3000 + [corpus.row(i, corpus.prose(i, 40), "en") for i in range(900)]
    model = languages.fit(spark.createDataFrame(rows, corpus.SCHEMA), F.lit(True))
    assert set(model.languages) == {"de", "en"}
