"""Operator-level tests on small rows built here, including odd ones."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from dotsearch.functions.metadata import parse_literal_dict
from dotsearch.functions.text import compose, normalize_query, preview, tokens
from dotsearch.functions.vectors import hash_embed, hash_embed_tokens_sql
from dotsearch.operators import prepare as prep
from dotsearch.operators import similarity as sim
from dotsearch.operators import upsert as up
from dotsearch.operators.embed import PythonHashingEncoder, embed_queries, py_hash_vector
from dotsearch.sources import staging
from dotsearch.sources.articles_csv import count_lines, read_articles
from dotsearch.sources.index_store import VectorIndex, batches_for

# A made-up article download: doubled quotes, a quoted line break, a blank
# line, null-like tokens and edge spaces.
ODD_CSV = 'id,title,subtitle\n7,Alpha,Beta\n8,Solo,\n9,"Say ""hi"", ok","two\nlines"\n\n10,NA,null\n11,""," x "\n'
SCHEMA = "id STRING, title STRING, subtitle STRING"


def _write(scratch, name, text):
    path = os.path.join(scratch, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


@pytest.mark.parametrize("missing, expected", [
    ("", ["Alpha Beta", "Solo ", 'Say "hi", ok two\nlines', " ", "  x "]),
    ("nan", ["Alpha Beta", "Solo nan", 'Say "hi", ok two\nlines', "nan nan", "nan  x "]),
])
def test_csv_download_prepares_like_a_dataframe_reader(spark, scratch, missing, expected):
    path = _write(scratch, "a.csv", ODD_CSV)
    df = read_articles(spark, path, SCHEMA).withColumn("line_no", F.monotonically_increasing_id())
    prepared = prep.assign_row_ids(
        prep.clean_text(df, missing=missing).withColumn("text", compose("title", "subtitle")), "line_no"
    )
    rows = sorted(prepared.select("id", "text").collect(), key=lambda r: int(r.id))
    assert [r.id for r in rows] == ["0", "1", "2", "3", "4"]
    assert [r.text for r in rows] == expected
    assert count_lines(spark, path).first()["lines"] == 8


def test_csv_download_failures(spark, scratch):
    with pytest.raises(AnalysisException):
        read_articles(spark, os.path.join(scratch, "missing.csv"), SCHEMA).collect()
    no_subtitle = _write(scratch, "b.csv", "id,title\n1,x\n")
    with pytest.raises(Exception):
        read_articles(spark, no_subtitle, SCHEMA).collect()
    extra = _write(scratch, "c.csv", "id,title,subtitle\n1,x,y,z\n")
    with pytest.raises(Exception):
        read_articles(spark, extra, SCHEMA).collect()
    header_only = _write(scratch, "d.csv", "id,title,subtitle\n")
    assert read_articles(spark, header_only, SCHEMA).count() == 0


def test_csv_staging_round_trip_keeps_every_string(spark, scratch):
    texts = ["", " lead", "trail ", 'q"uote', "comma,", "cr\rlf\r\n", "nan", "NA", "ü ü", "​", "emoji 😀"]
    df = spark.createDataFrame([(str(i), t, t) for i, t in enumerate(texts)], "id STRING, title STRING, subtitle STRING")
    loc = os.path.join(scratch, "stage")
    staging.write_staged(df, loc, "csv")
    back = staging.read_staged(spark, loc, "id STRING, title STRING, subtitle STRING")
    assert sorted(back.collect()) == sorted(df.collect())
    # a second write replaces the first for readers
    staging.write_staged(df.limit(2), loc, "csv")
    assert staging.read_staged(spark, loc, "id STRING, title STRING, subtitle STRING").count() == 2


@pytest.mark.parametrize("cell, status, title", [
    ("{'title': 'a b'}", "ok", "a b"),
    ('{\'title\': "it\'s"}', "ok", "it's"),
    ("{'title': 'a\\xa0b'}", "ok", "a\xa0b"),
    ("{'title': '\\U0001f600', 'lang': 'en'}", "ok", "\U0001f600"),
    ("{'title': 'x', 'title': 'y'}", "ok", "y"),
    ("{'title': str(1)}", "invalid", None),
    ("{'title': 'x' + 'y'}", "invalid", None),
    ("{'title': 'trunc", "invalid", None),
    ("{'name': 'x'}", "invalid", None),
    ("{'title': 5}", "invalid", None),
    ("__import__('os')", "invalid", None),
    (None, "null", None),
])
def test_literal_metadata_is_parsed_not_evaluated(cell, status, title):
    got = parse_literal_dict(cell)
    assert got[0] == status and got[1] == title


def test_batches_and_previews(spark):
    assert [batches_for(n) for n in (0, 1, 100, 101, 250)] == [0, 1, 1, 2, 3]
    emoji = "😀" * 60
    df = spark.createDataFrame([("Short",), (emoji,), (None,), ("a\nb",)], "t STRING")
    got = [r[0] for r in df.select(preview("t")).collect()]
    assert got == ["Short...", "😀" * 50 + "...", "...", "a\nb..."]


def _index(spark, rows, dim=3):
    return spark.createDataFrame(rows, "id STRING, values ARRAY<FLOAT>, meta_title STRING")


TOY = [("a", [1.0, 0.0, 0.0], "A"), ("b", [0.0, 1.0, 0.0], "B"), ("c", [2.0, 0.0, 0.0], "C"),
       ("d", [1.0, 0.0, 0.0], "D"), ("e", [-1.0, 0.0, 0.0], "E"), ("z", [0.0, 0.0, 0.0], "Z")]


def test_conflicting_messages_fail(spark):
    msgs = spark.createDataFrame(
        [("b", 1, "upsert", [3.0, 0.0, 0.0], "x"), ("b", 1, "upsert", [4.0, 0.0, 0.0], "x")],
        "post_id STRING, seq BIGINT, op STRING, vec ARRAY<FLOAT>, meta_title STRING")
    with pytest.raises(Exception, match="conflicting"):
        up.latest_versions(msgs).collect()


def test_index_versions_only_become_current_when_valid(spark, scratch):
    ix = VectorIndex(spark, os.path.join(scratch, "ix"))
    assert ix.current() is None and ix.read().count() == 0
    good = _index(spark, TOY)
    info = ix.write_version(good, encoder="toy", dim=3)
    assert (info.dim, info.metric, info.encoder, info.records, info.batches) == (3, "dotproduct", "toy", 6, 1)
    assert ix.read().schema["values"].metadata == {"dim": 3, "metric": "dotproduct", "encoder": "toy"}
    bad = _index(spark, [("x", [1.0, 0.0], "X"), ("y", [float("nan"), 0.0, 0.0], "Y"), ("w", None, "W")])
    with pytest.raises(ValueError):
        ix.write_version(bad, encoder="toy", dim=3)
    dup = _index(spark, [("x", [1.0, 0.0, 0.0], "X"), ("x", [1.0, 0.0, 0.0], "X")])
    with pytest.raises(ValueError):
        ix.write_version(dup, encoder="toy", dim=3)
    assert ix.current().version == info.version
    assert ix.read().count() == 6
    only_a = ix.write_version(_index(spark, TOY[:1]), encoder="toy", dim=3)
    assert ix.current().version == only_a.version and ix.read().count() == 1


def test_query_encoder_must_match_index(spark, scratch):
    from dotsearch.operators.embed import HashingEncoder, recorded_encoder

    q = spark.createDataFrame([(1, "x")], "query_id INT, query_text STRING")
    with pytest.raises(ValueError):
        embed_queries(q, PythonHashingEncoder(), "minilm-l6-v2-384")
    docs = spark.createDataFrame([("0", "a b")], "id STRING, t STRING")
    index = docs.select("id", HashingEncoder().recorded("t"), F.col("t").alias("meta_title"))
    path = os.path.join(scratch, "ix")
    index.write.parquet(path)
    stored = spark.read.parquet(path)
    assert recorded_encoder(stored) == "hash-md5-384"
    assert embed_queries(q, HashingEncoder(), stored).count() == 1
    other = stored.select("id", F.col("values").alias("values", metadata={"encoder": "minilm-l6-v2-384"}))
    with pytest.raises(ValueError):
        embed_queries(q, HashingEncoder(), other)


# Made-up texts exercising case, marks, zero-width and non-breaking spaces,
# CJK, Arabic, emoji, full-width letters and very long input.
ODD_TEXTS = [
    "What is ETHICS in AI", "", None, "   ", "café café", "a​b c", "日本語のテキスト",
    "مرحبا بالعالم", "😀 emoji 🎉 party", "ＦＵＬＬ width", "İstanbul ΟΔΟΣ", "x" * 5000 + " y " * 3000,
    "don't stop-me now_please", "12 345 6.7",
]


def test_hash_encoder_paths_agree(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(ODD_TEXTS)], "i INT, t STRING")
    out = df.select(
        "i", "t",
        hash_embed("t").alias("arrow"),
        hash_embed_tokens_sql(tokens("t")).alias("sql"),
        PythonHashingEncoder().column("t").alias("udf"),
    ).orderBy("i").collect()
    for r in out:
        ref = py_hash_vector(r.t)
        for v in (r.arrow, r.sql, r.udf):
            np.testing.assert_allclose(np.asarray(v, dtype=np.float32), ref, atol=1e-7)
        n = float(np.linalg.norm(ref))
        assert n == 0.0 or abs(n - 1.0) < 1e-6
    a = np.asarray(out[0].arrow)
    assert a[364] < 0 and a[166] > 0 and a[175] > 0 and a[105] > 0 and a[98] < 0


def test_case_and_spacing_variants_embed_alike(spark):
    df = spark.createDataFrame([("What  is ethics",), (" what IS ethics ",)], "t STRING")
    v = [r[0] for r in df.select(hash_embed("t")).collect()]
    assert v[0] == v[1]
    n = [r[0] for r in df.select(normalize_query("t")).collect()]
    assert n == ["what is ethics", "what is ethics"]


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_row_ids_are_dense_under_any_partitioning(spark, parts):
    df = spark.range(0, 1000).select((F.col("id") * 7 + 3).alias("line_no")).repartition(parts)
    ids = prep.assign_row_ids(df, "line_no", num_partitions=parts).collect()
    got = sorted((r.line_no, int(r.id)) for r in ids)
    assert [i for _, i in got] == list(range(1000))
    subset = prep.assign_row_ids(df.filter(F.col("line_no") % 3 == 0), "line_no", num_partitions=parts)
    sub = sorted(int(r.id) for r in subset.collect())
    assert sub == list(range(len(sub)))


def test_similarity_blocks_match_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 8)).astype(np.float32)
    x[5] = x[4]
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    rows = [(str(i), x[i].tolist()) for i in range(200)]
    recs = spark.createDataFrame(rows, "id STRING, values ARRAY<FLOAT>")
    got = sim.top_k_similar(recs, 3, block_rows=40, id_type="int", chunk=7).collect()
    s = x.astype(np.float64) @ x.astype(np.float64).T
    np.fill_diagonal(s, -np.inf)
    for r in got:
        order = sorted(range(200), key=lambda j: (-round(s[int(r.id), j], 6), str(j)))
        assert r.similar_id == order[r.rank - 1]
    pairs = sim.pairs_above(recs.select(F.col("id").cast("long").alias("id"), "values"), 0.5, block_rows=40,
                            chunk=7).collect()
    want = {(i, j) for i in range(200) for j in range(i + 1, 200) if s[i, j] >= 0.5}
    assert {(r.id_a, r.id_b) for r in pairs} == want


def test_connected_components_follow_long_chains(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, 101), (102, 101), (200, 300)]
    df = spark.createDataFrame(edges, "src BIGINT, dst BIGINT")
    comp = {r.node: r.component for r in sim.connected_components(df).collect()}
    assert all(comp[i] == 0 for i in range(41))
    assert comp[100] == comp[101] == comp[102] == 100
    assert comp[200] == comp[300] == 200


def test_weekly_schedule_skips_missed_weeks_and_retries_once():
    import datetime as dt

    from dotsearch.plans.weekly import Schedule, with_retries

    s = Schedule()
    start = s.start
    assert s.due_slot(None, start - dt.timedelta(days=1)) is None
    assert s.due_slot(None, start + dt.timedelta(days=20)) == start + dt.timedelta(days=14)
    # three weeks missed: only the latest slot is due, nothing is back-filled
    assert s.due_slot(start, start + dt.timedelta(days=22)) == start + dt.timedelta(days=21)
    assert s.due_slot(start + dt.timedelta(days=21), start + dt.timedelta(days=22)) is None
    calls, waits = [], []

    def flaky():
        calls.append(1)
        if len(calls) == 1:
            raise RuntimeError("transient")
        return "done"

    assert with_retries(flaky, "flaky", retries=1, delay_s=300, sleep=waits.append) == "done"
    assert waits == [300]

    def broken():
        raise RuntimeError("always")

    with pytest.raises(RuntimeError):
        with_retries(broken, "broken", retries=1, delay_s=300, sleep=waits.append)


class _Encoding:
    def __init__(self, ids, mask):
        self.ids, self.attention_mask = ids, mask


class _WordTokenizer:
    """Stand-in tokenizer: one id per word, padded to the longest text."""

    def encode_batch(self, texts):
        rows = [[(hash(w) % 50) + 1 for w in t.split()] or [0] for t in texts]
        width = max(len(r) for r in rows)
        return [_Encoding(r + [0] * (width - len(r)), [1] * len(r) + [0] * (width - len(r))) for r in rows]


class _Input:
    def __init__(self, name):
        self.name = name


class _EmbeddingSession:
    """Stand-in ONNX session: token embeddings from a fixed table."""

    def __init__(self, dim=6):
        self.table = np.random.default_rng(0).normal(size=(64, dim)).astype(np.float32)

    def get_inputs(self):
        return [_Input("input_ids"), _Input("attention_mask")]

    def run(self, _, feeds):
        return [self.table[feeds["input_ids"]]]


def test_model_encoder_batches_pool_and_normalise():
    from dotsearch.operators.embed import encode_texts

    tok, sess = _WordTokenizer(), _EmbeddingSession()
    texts = ["a b c", "a", None, "b c d e f g"] * 60
    for bs in (1, 7, 100, 1000):
        vecs = encode_texts(texts, tok, sess, batch_size=bs)
        assert len(vecs) == len(texts)
        for t, v in zip(texts, vecs):
            ids = [(hash(w) % 50) + 1 for w in (t or "").split()] or [0]
            pooled = sess.table[ids].mean(axis=0)
            np.testing.assert_allclose(v, pooled / np.linalg.norm(pooled), rtol=1e-5)


def test_json_metadata_dialect_and_csv_maps(spark, scratch):
    from dotsearch.functions.metadata import decode_title

    cells = ['{"title": "a b"}', '{"title": "it\'s \\u00a0"}', '{"name": "x"}', "not json", None]
    df = spark.createDataFrame([(c,) for c in cells], "c STRING")
    got = [tuple(r[0][:2]) for r in df.select(decode_title("c", "json")).collect()]
    assert got == [("ok", "a b"), ("ok", "it's \xa0"), ("invalid", None), ("invalid", None), ("null", None)]
    staged = spark.createDataFrame([("0", {"title": 'q"uote, x\nnan'}), ("1", {"title": ""})],
                                   "id STRING, metadata MAP<STRING,STRING>")
    loc = os.path.join(scratch, "maps")
    staging.write_staged(staged, loc, "csv")
    back = staging.read_staged(spark, loc, "id STRING, metadata MAP<STRING,STRING>", text_cols=())
    assert sorted((r.id, r.metadata) for r in back.collect()) == [("0", {"title": 'q"uote, x\nnan'}), ("1", {"title": ""})]


def test_minhash_pairs_with_a_large_group_of_copies(spark):
    from dotsearch.operators.minhash import similar_pairs

    base = "the quick brown fox jumps over the lazy dog near the river bank today".split()
    docs = [(i, base) for i in range(60)]                      # sixty exact copies
    docs += [(100 + i, base[:-1] + [f"w{i}"]) for i in range(5)]  # near copies
    docs += [(200 + i, [f"u{i}_{j}" for j in range(12)]) for i in range(20)]  # unrelated
    docs += [(300, []), (301, ["solo"])]
    df = spark.createDataFrame(docs, "id BIGINT, toks ARRAY<STRING>")
    from dotsearch.functions.text import shingles

    got = similar_pairs(df.select("id", shingles("toks").alias("sh")), 0.7, set_col="sh").collect()
    pairs = {(r.id_a, r.id_b): r.similarity for r in got}

    def sh(t):
        return {" ".join(t[i:i + 3]) for i in range(len(t) - 2)} if len(t) >= 3 else ({" ".join(t)} if t else set())

    sets = {i: sh(t) for i, t in docs if t}
    ids = sorted(sets)
    want = {}
    for x in range(len(ids)):
        for y in range(x + 1, len(ids)):
            a, b = sets[ids[x]], sets[ids[y]]
            j = len(a & b) / len(a | b)
            if j >= 0.7:
                want[(ids[x], ids[y])] = j
    assert set(pairs) == set(want)
    assert all(abs(pairs[p] - want[p]) < 1e-12 for p in want)


def test_pipeline_operator_functions(spark, scratch):
    from dotsearch.operators import api

    idx = _index(spark, TOY)
    checked = api.check_vectors(spark.createDataFrame(
        [("a", [1.0, 0.0, 0.0]), ("b", [1.0, 0.0]), ("c", None)], "id STRING, values ARRAY<FLOAT>"), dim=3)
    assert sorted((r.id, r.reason) for r in checked.collect()) == [("a", None), ("b", "wrong_dim"), ("c", "null_vector")]
    with pytest.raises(Exception, match="invalid vector"):
        api.check_vectors(checked.drop("reason"), dim=3, on_invalid="error").collect()
    info = api.replace_index(idx, os.path.join(scratch, "ix"), encoder="toy", dim=3)
    assert info.records == 6
    ups = spark.createDataFrame([("b", 2, "upsert", [0.5, 0.0, 0.0], "B2"), ("a", 1, "delete", None, None)],
                                "key STRING, version BIGINT, op STRING, vec ARRAY<FLOAT>, meta_title STRING")
    merged = api.upsert_vectors(idx, ups, key="key", seq_col="version")
    assert sorted(r.id for r in merged.collect()) == ["b", "c", "d", "e", "z"]
    q = spark.createDataFrame([(1, [1.0, 0.0, 0.0])], "query_id INT, qvec ARRAY<FLOAT>")
    top = api.search_top_k(merged, q, 2, dim=3).orderBy("rank").collect()
    assert [(r.id, r.meta_title) for r in top] == [("c", "C"), ("d", "D")]
    assert [tuple(r) for r in api.load_stats(idx).collect()] == [(6, 1)]
    staged = spark.createDataFrame([("0", "{'title': 'x'}"), ("1", "{'t': 1}")], "id STRING, metadata STRING")
    ok, bad = api.extract_text(staged)
    assert [r.text for r in ok.collect()] == ["x"] and bad.count() == 1
