"""Prepare the training corpus: language, near-duplicates, source mix, packing.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame; it is
stored, and the next stage reads it.  All stages but the last return the columns of
``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import languages, mixing, near_duplicates, packing
from tidemark.llm.common import documents, stored


def whole(docs: DataFrame) -> DataFrame:
    """Rows as one column ``document`` beside a ``row_number``, so that no column of theirs meets another of the same name."""
    return docs.select(F.monotonically_increasing_id().alias("row_number"), F.struct(*docs.columns).alias("document"))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labels know; texts without letters or far from all languages go."""
    model = languages.fit(docs, F.lit(True))
    found = languages.identify(whole(docs).select("document", "document.text"), model)
    return found.where("not lang_rejected").select("document.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id.

    Rows are told apart by a stored number, so that one stays of rows that repeat an id or
    have none; a row without an id stays only where its group has no other."""
    numbered = stored(whole(docs), "numbered")
    groups = near_duplicates.near_duplicates(numbered.select("row_number", "document.text"), "row_number")
    groups = groups.select(F.col("doc_id").alias("row_number"), "component_id")
    first = F.struct(F.col("doc_id").isNull(), "doc_id", "row_number")
    kept = numbered.select("row_number", "document.doc_id").join(groups, "row_number").groupBy("component_id")
    kept = kept.agg(F.min_by("row_number", first).alias("row_number")).select("row_number")
    # The groups grow with the corpus, so they are joined by a shuffle at every size.
    return numbered.join(kept.hint("merge"), "row_number", "left_semi").select("document.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, each row by itself, with an id or without."""
    numbered = stored(whole(docs), "numbered")
    copies = mixing.mix(numbered.select("row_number", "document.text", "document.source"), id_column="row_number")
    copies = copies.where("copies > 0").select(F.col("doc_id").alias("row_number"), "copies")
    # The copies grow with the corpus, so they are joined by a shuffle at every size.
    taken = numbered.join(copies.hint("merge"), "row_number")
    return taken.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences: every piece with its token ids."""
    return packing.pack(docs)


STAGES = [
    ("language ID", known_language),
    ("near-duplicates", one_of_each_group),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; returns the packed sequences."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
