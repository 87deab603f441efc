"""Spelling variants, sessions, the neural encoder, purging and encoder checks."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from dotsearch.functions.text import normalize_query
from dotsearch.operators.embed import HashingEncoder, token_windows
from dotsearch.operators.hybrid import hybrid_matches
from dotsearch.operators.spelling import close_words
from dotsearch.plans import encoder_jobs, query_log, search_jobs
from dotsearch.sources import staging, tables
from dotsearch.sources.articles_csv import read_plain_download
from dotsearch.sources.index_store import VectorIndex
from spark_fixtures import data_dir


def all_pairs(searched, words):
    """Every pair compared."""
    allowed = F.when(F.length("word") >= 6, 2).otherwise(1)
    pairs = searched.toDF("word").crossJoin(words.toDF("variant")).withColumn("distance", F.levenshtein("word", "variant"))
    return {tuple(r) for r in pairs.filter((F.col("distance") > 0) & (F.col("distance") <= allowed)).collect()}


def test_close_words_equal_all_pairs(spark):
    base = ["a", "ab", "abc", "naïve", "search", "déjà", "日本語", "x" * 19, "y" * 22, "abcdefghijklmnopqrstu", "abcdefghijklmnopqrstuvwxyz" * 3]
    rng = np.random.default_rng(1)
    words = set(base)
    for w in base:
        for _ in range(40):
            letters = list(w)
            for _ in range(rng.integers(1, 4)):
                at = int(rng.integers(0, len(letters) + 1))
                letters[at:at + int(rng.integers(0, 2))] = rng.choice(["", "q", "é", "a"])
            words.add("".join(letters))
    words = sorted(w for w in words if w)
    table = spark.createDataFrame([(w,) for w in words], "w string")
    got = {tuple(r) for r in close_words(table, table).collect()}
    assert got == all_pairs(table, table) and len(got) > 500


def test_spelling_variants_of_the_log(spark):
    folder = data_dir("sf0.001")
    rows = query_log.query_spelling_variants(spark, folder)
    words = tables.load(spark, folder, "articles").select("post_id", F.explode(F.array_distinct(F.regexp_extract_all(
        F.lower(F.concat_ws(" ", "title", "subtitle")), F.lit(r"[\p{L}\p{N}]+"), 0))).alias("w"))
    searched = tables.load(spark, folder, "search_queries").select(F.explode(F.regexp_extract_all(
        F.lower("query_text"), F.lit(r"[\p{L}\p{N}]+"), 0)).alias("w")).distinct()
    posts = {r.w: r.n for r in words.groupBy("w").agg(F.count_distinct("post_id").alias("n")).collect()}
    assert {tuple(r) for r in rows.collect()} == {
        (*pair, posts[pair[1]]) for pair in all_pairs(searched, words.select("w").distinct())}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_sessions_equal_a_plain_version(spark, sf):
    folder = data_dir(sf)
    log = tables.load(spark, folder, "search_queries").select(
        "client", F.unix_micros("asked_at"), normalize_query("query_text")).collect()
    want, last = [], {}
    for client, at, text in sorted(log, key=lambda r: (r[0] or "", r[1])):
        session = last.get(client)
        if session is None or at - session[1] > 1_800_000_000:
            session = last[client] = [at, at, 0, set()]
            want.append((client, session))
        session[1] = at
        session[2] += 1
        session[3] |= {text} if text else set()
    got = query_log.search_sessions(spark, folder).select(
        "client", F.unix_micros("session_start"), F.unix_micros("session_end"), "n_queries", "n_texts").collect()
    assert sorted(map(tuple, got)) == sorted((c, a, b, n, len(t)) for c, (a, b, n, t) in want)


def test_sessions_join_at_the_gap_and_split_after_it(spark, scratch):
    gap = 1_800_000_000
    rows = [("web", at, "a b" if at else " ") for at in (0, gap, gap, 2 * gap + 1, 3 * gap + 1)] + [("api", 5, None)]
    spark.createDataFrame(rows, "client string, at long, query_text string").select(
        "client", F.timestamp_micros("at").alias("asked_at"), "query_text").write.parquet(f"{scratch}/search_queries.parquet")
    got = query_log.search_sessions(spark, scratch).select("client", F.unix_micros("session_start"), "n_queries", "n_texts").collect()
    assert sorted(map(tuple, got)) == [("api", 5, 1, 0), ("web", 0, 3, 1), ("web", 2 * gap + 1, 2, 1)]


def test_hybrid_search_in_blocks_and_without_words(spark):
    rows = [(str(i), np.eye(4)[i % 4].tolist(), t) for i, t in enumerate(["Red fox", "red red car", None, "blue sky", "a fox"])]
    index = spark.createDataFrame(rows, "id string, values array<float>, meta_title string")
    asked = [(1, [1.0, 0.0, 0.0, 0.0], "RED fox"), (2, [0.0, 1.0, 0.0, 0.0], None), (3, [0.0, 0.0, 1.0, 0.0], "unknown")]
    queries = spark.createDataFrame(asked, "query_id long, qvec array<float>, query_text string")
    got = hybrid_matches(index, queries, 2, dim=4, block_queries=1).collect()
    assert sorted(r[:3] for r in map(tuple, got)) == [(1, 1, "0"), (1, 2, "4"), (2, 1, "1"), (2, 2, "0"), (3, 1, "2"), (3, 2, "0")]
    assert [r.score for r in got if r.query_id == 1 and r.rank == 1] == [1.0]
    assert hybrid_matches(index.limit(0), queries, 2, dim=4).count() == 0


def test_long_texts_are_read_in_windows(spark):
    assert token_windows([1, 5, 6, 7, 2], 4) == [[1, 5, 6, 2], [1, 7, 2]]
    folder = data_dir("sf0.001")
    encoder = encoder_jobs.stored_encoder(spark, folder)
    texts = ["short", "word " * 2000, "word " * 2000 + "another end", None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "i long, t string").select("i", encoder.column("t").alias("v")).orderBy("i").collect()
    vectors = np.array([r.v for r in rows])
    assert vectors.shape == (5, 384) and np.allclose(np.linalg.norm(vectors, axis=1), 1, atol=1e-5)
    assert (vectors[3] == vectors[4]).all() and not np.allclose(vectors[1], vectors[2], atol=1e-6)


def test_model_search_returns_a_text_itself_first(spark):
    folder = data_dir("sf0.001")
    index = encoder_jobs.embed_articles_model_encoder(spark, folder)
    assert index.schema["values"].metadata["encoder"] == "minilm-l6-v2-384" and index.count() > 0
    found = encoder_jobs.search_model_encoder(spark, folder)
    per_query = {r.query_id: r.n for r in found.groupBy("query_id").agg(F.count("*").alias("n")).collect()}
    texts = tables.load(spark, folder, "search_queries").filter("query_text IS NOT NULL").count()
    assert len(per_query) == texts + 1 and set(per_query.values()) == {5}


def test_queries_are_refused_for_an_index_of_another_encoder(spark, scratch):
    index = VectorIndex(spark, scratch)
    record = spark.createDataFrame([("1", "a")], "id string, meta_title string").select("id", HashingEncoder().column("meta_title").alias("values"), "meta_title")
    index.write_version(record, encoder="another")
    with pytest.raises(ValueError, match="another"):
        search_jobs.embed_queries(spark, data_dir("sf0.001"), index)
    index.write_version(record, encoder=HashingEncoder().name)
    assert search_jobs.embed_queries(spark, data_dir("sf0.001"), index).count() > 0


def test_purging_leaves_the_current_index_and_what_others_wrote(spark, scratch):
    index = VectorIndex(spark, scratch)
    record = spark.createDataFrame([("1", "a")], "id string, meta_title string").select("id", HashingEncoder().column("meta_title").alias("values"), "meta_title")
    index.write_version(record, encoder="e")
    info = index.write_version(record, encoder="e")
    with pytest.raises(ValueError, match="repeated ids"):
        index.write_version(record.union(record), encoder="e")
    os.makedirs(f"{scratch}/versions/of-someone-else/data")
    current = index.read()
    assert len(index.purge()) == 2 and index.purge() == []
    assert sorted(os.listdir(f"{scratch}/versions")) == [info.version, "of-someone-else"]
    assert current.count() == 1
    location = f"{scratch}/staging"
    kept = [staging.write_staged(record, location) for _ in range(3)][-1]
    assert len(staging.purge_staged(spark, location)) == 2 and os.listdir(location) == [os.path.basename(kept)]


@pytest.mark.parametrize("header", ["url,subtitle", "subtitle,title"])
def test_a_plain_download_with_differing_headers_is_refused(spark, scratch, header):
    for name, text in (("a.csv", "title,subtitle\nx,y\n"), ("b.csv", f"{header}\n1,2\n")):
        with open(f"{scratch}/{name}", "w") as f:
            f.write(text)
    with pytest.raises(Exception, match="(?i)header"):
        read_plain_download(spark, scratch).collect()
