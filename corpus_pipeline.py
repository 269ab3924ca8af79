"""From raw documents to token ids: filter, de-duplicate, decontaminate, encode.

``STAGES`` lists the steps in order. Each takes (spark, docs, tables folder) and
returns the documents it keeps, with all their columns; the last returns their
token ids. ``run`` applies them to the documents of a folder and writes each
result, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from littoral.llm import (
    byte_bpe,
    decontamination,
    near_duplicates,
    quality_classifier,
    quality_rules,
)
from littoral.llm.workspace import Workspace
from littoral.tables import read_table


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Rows whose doc_id is not among the rejected ones; rows without an id stay.

    Spark sends the rejected ids to all tasks if they are few and shuffles otherwise.
    """
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the quality classifier, taught by the labels table, scores too low."""
    scores = quality_classifier.quality_scores(docs, read_table(spark, tables, "labels"))
    return without(docs, scores.filter(scores["score"] < quality_classifier.KEEP_FROM))


def drop_rule_breakers(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop short, repetitive and boilerplate documents, and the boilerplate lines of all others."""
    return quality_rules.clean_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the least id of each class of near duplicates."""
    return without(docs, near_duplicates.near_duplicate_classes(docs).filter("not representative"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark table."""
    return without(docs, decontamination.contaminated_documents(docs, read_table(spark, tables, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of each document."""
    return byte_bpe.encode_texts(docs, byte_bpe.rank_file())


STAGES = [
    ("quality classifier", drop_low_quality),
    ("quality rules", drop_rule_breakers),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("token ids", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Token ids of the documents that pass all stages."""
    work = Workspace(spark, "corpus_pipeline")
    docs = read_table(spark, tables, "documents")
    for _, stage in STAGES:
        docs = work.save(stage(spark, docs, tables))
    return docs
