"""From crawled documents to packed training sequences.

Each stage takes the documents that the stage before it kept and returns those that
it keeps; the last one returns the packed pieces.  ``run`` writes every stage's
result as Parquet below the shared folder of ``spark.checkpoint.dir`` and reads it
back, so a lost executor costs a stage's open tasks and not the stages before it.

Defined results for odd rows: null, empty and very short texts fail the quality rules;
repeated rows and near copies leave one document; texts of any length are read whole; an
empty table gives no pieces; columns besides those of ``documents`` pass through to packing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dotsearch.llm import decontaminate, language_id, line_rules, near_dedup, packing, queries
from dotsearch.sources.fs import new_run_dir
from dotsearch.sources.tables import load


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules and lines that a host repeats everywhere."""
    return line_rules.filter_documents(docs)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are in none of the labelled languages."""
    return language_id.keep_identified(docs, language_id.train_network(docs.select("text", "lang")))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark passage."""
    return decontaminate.drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents' tokens into training sequences."""
    return packing.pack_documents(docs, queries.tokenizer_file(queries.WORD_TOKENIZER), queries.END_ID)


STAGES = [
    ("quality rules", quality_rules),
    ("language", known_language),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs = load(spark, sf_dir, "documents")
    work = new_run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
