"""The corpus pipeline on small documents with odd rows."""

from pyspark.sql import functions as F

import corpus
import corpus_pipeline


def test_stages(spark):
    copies = [corpus.row(3000 + i, corpus.prose(77, 300)) for i in range(30)]
    docs = corpus.documents(spark, extra=copies).withColumnRenamed("n_chars", "size")  # a name the operators use too
    texts = {r.text for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, corpus_pipeline.stored(stage(spark, docs, ""), "stage")
        assert docs.columns == before.columns
        assert {r.text for r in docs.collect()} <= texts
        if name == "near-duplicates":
            assert docs.where("doc_id >= 3000").count() == 1
    assert docs.count() > 30
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() >= docs.count()


def test_clean_documents_stay(spark):
    docs = corpus.documents(spark)
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.where("doc_id < 900").count() == 60


def test_texts_that_share_an_id_stay(spark):
    twice = [corpus.row(4000, corpus.prose(1, 200)), corpus.row(4000, corpus.prose(2, 200)), corpus.row(4000, corpus.prose(2, 200))]
    kept = corpus_pipeline.one_of_each_group(spark, corpus.documents(spark, extra=twice), "")
    assert kept.where("doc_id = 4000").count() == 2


def test_one_of_each_group_stays_without_ids(spark):
    text = corpus.prose(8, 300)
    rows = [corpus.row(None, text), corpus.row(None, text), corpus.row(5001, text), corpus.row(5000, text),
            corpus.row(None, corpus.prose(9, 300)), corpus.row(None, corpus.prose(9, 300))]
    kept = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(rows, corpus.SCHEMA), "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, corpus.prose(9, 300)), (5000, text)]


def test_no_documents(spark):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, corpus.empty(spark), "").count() == 0


def words(docs):
    return sum(len((r.text or "").split()) for r in docs.collect())


def test_columns_with_the_names_used_inside(spark):
    docs = corpus.documents(spark)
    names = ["row_number", "document", "lang_pred", "lang_score", "lang_rejected", "lang_found", "copies", "mix_copies", "chance", "draw",
             "component_id", "size", "target", "ids"]
    for name in names:
        docs = docs.withColumn(name, F.lit(name))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = corpus_pipeline.stored(stage(spark, docs, ""), "stage")
        assert docs.columns == columns and all(r[n] == n for r in docs.limit(5).collect() for n in names)
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() >= docs.count() > 30


def test_the_mix_has_its_size_without_ids(spark):
    docs = corpus.documents(spark, 300).withColumn("doc_id", F.lit(None).cast("long")).where("length(text) < 5000")
    assert abs(words(corpus_pipeline.mixed_sources(spark, docs, "")) / words(docs) - 1.5) < 0.02
