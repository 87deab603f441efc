"""The operators applied to whole tables of a folder: each ``query(spark, folder)``.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality), ``pages`` (page_id, url, html), ``benchmark`` (item_id, text) and
``embeddings`` (vec_id, embedding) as Parquet.  Tokenizer files are taken from the folder that the environment variable
TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dotsearch.llm import (centroids, decontaminate, html_text, language_id, line_rules, near_dedup, packing, quality_model,
                           sharding, simhash, term_search, token_counts, url_filter)
from dotsearch.sources.fs import new_run_dir
from dotsearch.sources.tables import load

SHARDS = 40
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
#: The id that ends a packed document.
END_ID = 2
#: Documents scoring at least this are predicted to be good.
GOOD_SCORE = 0.3
URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
             ("net/es/", "block"), ("net/fr/", "block")]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """A document's fold, fixed by its id, that keeps evaluation apart from learning."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the written shards of a uniform shuffle, with its size and checksum."""
    placed = sharding.shuffle_into_shards(load(spark, folder, "documents"), sharding.record_bytes(F.col("text")), SHARDS)
    written = sharding.write_shards(placed, new_run_dir(spark, "shards"))
    return written.select("doc_id", sharding.record_bytes(F.col("text")).alias("size"),
                         F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("rows").alias("law"),
                         "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    texts = html_text.extract_main_text(load(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in training sequences, with a checksum per piece."""
    pieces = packing.pack_documents(load(spark, folder, "documents"), tokenizer_file(WORD_TOKENIZER), END_ID)
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A calibrated quality score of every document; a fifth of the labels is held out."""
    docs = load(spark, folder, "documents").select("doc_id", "text")
    model = quality_model.train_quality(docs, load(spark, folder, "labels").filter(_fold(5) != 0))
    return quality_model.score_quality(docs, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates over pairs of words."""
    groups = near_dedup.near_duplicates(load(spark, folder, "documents"), shingle_words=2, percent=80)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark passage found in a document."""
    return decontaminate.benchmark_matches(load(spark, folder, "documents"), load(spark, folder, "benchmark"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page allowed or blocked by its URL."""
    return url_filter.judge_urls(load(spark, folder, "pages"), URL_RULES)


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The number of unigram tokens of every document."""
    vocabulary = token_counts.unigram_vocabulary(tokenizer_file(PIECE_MODEL))
    return token_counts.count_tokens(load(spark, folder, "documents"), vocabulary)


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return line_rules.judge_documents(load(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a third of the labels is held out."""
    docs = load(spark, folder, "documents")
    network = language_id.train_network(docs.filter(_fold(3) != 1).select("text", "lang"))
    return language_id.identify_languages(docs, network).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of close fingerprints."""
    groups = simhash.fingerprint_groups(load(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's k-means cluster, with checksums of the centroids."""
    found = centroids.cluster_vectors(load(spark, folder, "embeddings"))
    components = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(components, 256).alias("centroid_sha256"))


def benchmark_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item's terms best."""
    return term_search.search_items(load(spark, folder, "documents"), load(spark, folder, "benchmark"))
