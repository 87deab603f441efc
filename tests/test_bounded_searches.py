"""What leaves a task, and what is held at once, stays small however many batches it reads."""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from dotsearch.operators import diverse, embed, minhash, passages, similarity
from dotsearch.plans import encoder_jobs
from dotsearch.plans.staged_jobs import split_texts
from tests.spark_fixtures import data_dir


@pytest.fixture()
def index(spark):
    x = np.random.default_rng(2).normal(size=(900, 8))
    return spark.createDataFrame([(str(i), v.tolist()) for i, v in enumerate(x)], "id string, values array<float>")


def _plan(df):
    return df._jdf.queryExecution().toString()


def test_similar_records_are_found_without_shuffling_vectors(index):
    plan = _plan(similarity.top_k_similar(index, 3))
    assert "MapInArrow" in plan and "FlatMapGroups" not in plan


def test_a_task_returns_k_documents_per_query_from_all_its_batches(spark):
    held = {}

    class Passages:
        sparkSession = spark

        def select(self, *_):
            return self

        def mapInArrow(self, function, schema):
            held["task"] = function

    rng = np.random.default_rng(5)
    asked = pa.table({"query_id": np.arange(40), "qvec": pa.array(rng.normal(size=(40, 4)).tolist(), pa.list_(pa.float32()))})
    passages._block_documents(Passages(), asked, 5, 4, "")
    batches = [pa.RecordBatch.from_pydict({
        "doc_id": np.arange(n * 300, n * 300 + 300), "passage": pa.array([0] * 300, pa.int32()),
        "values": pa.array(rng.normal(size=(300, 4)).tolist(), pa.list_(pa.float32()))}) for n in range(6)]
    assert sum(len(b) for b in held["task"](iter(batches))) == 200


def test_only_records_that_beat_the_best_so_far_are_kept():
    rng = np.random.default_rng(7)
    x, q, first = (rng.normal(size=(n, 6)).astype(np.float32) for n in (2000, 30, 30))
    value = 0.7 * (x.astype(float) @ q.astype(float).T) - 0.3 * (x.astype(float) @ first.astype(float).T)
    bars, ids = np.round(value.max(axis=0), 6), np.array([str(i) for i in range(2000)])
    best = diverse._best_values(SimpleNamespace(value=([first], [np.array(["none"] * 30)])))
    row, at, _, _ = best(x, q, np.ones(30, int), None, lambda: ids, bars)
    assert dict(zip(at.tolist(), row.tolist())) == dict(enumerate(value.argmax(axis=0).tolist())) and len(row) == 30


def test_texts_are_tokenised_a_few_batches_at_a_time():
    sizes = []

    class Tokenizer:
        def encode_batch(self, texts):
            sizes.append(len(texts))
            return [SimpleNamespace(ids=[1, 2], attention_mask=[1, 1]) for _ in texts]

    session = SimpleNamespace(get_inputs=lambda: [], run=lambda _, feeds: [np.ones((*feeds["input_ids"].shape, 3), np.float32)])
    assert len(embed.encode_texts(["a b"] * 95, Tokenizer(), session, batch_size=2)) == 95
    assert max(sizes) == 20 and sum(sizes) == 95


def test_long_texts_go_through_the_model_in_smaller_batches():
    shapes = []
    tokenizer = SimpleNamespace(encode_batch=lambda texts: [SimpleNamespace(ids=[1] * len(t), attention_mask=[1] * len(t)) for t in texts])

    def run(_, feeds):
        shapes.append(feeds["input_ids"].shape)
        return [np.ones((*shapes[-1], 3), np.float32)]

    session = SimpleNamespace(get_inputs=lambda: [], run=run)
    assert len(embed.encode_texts(["a" * 256] * 60 + ["a" * 20] * 140, tokenizer, session)) == 200
    assert max(n * longest for n, longest in shapes) <= 6400 and (100, 20) in shapes and sum(n for n, _ in shapes) == 200


def test_texts_are_decoded_before_an_encoder_reads_them(spark):
    staged = spark.createDataFrame([("1", "{'title': 'a'}"), ("2", "{'title': str(2)}"), ("3", None)], "id string, metadata string")
    texts, rejected = split_texts(staged)
    assert "EvalPython" not in _plan(texts) + _plan(rejected)
    assert [tuple(r) for r in texts.collect()] == [("1", "a")] and sorted(r.id for r in rejected.collect()) == ["2", "3"]


def test_model_search_in_blocks_finds_the_same(spark, monkeypatch):
    folder = data_dir("sf0.001")
    found = []
    for block in (encoder_jobs.BLOCK_QUERIES, 7):
        monkeypatch.setattr(encoder_jobs, "BLOCK_QUERIES", block)
        found.append(sorted((r.query_id, r.rank, r.id, r.meta_title) for r in encoder_jobs.search_model_encoder(spark, folder).collect()))
    assert found[0] and found[0] == found[1]


def test_texts_are_stored_with_one_key_per_band(spark):
    sets = spark.createDataFrame([([1, 2, 3],), ([1, 2, 3],), ([7, 8, 9],)], "h array<long>")
    a, b, other = (r[0] for r in sets.select(minhash.band_keys(sets.h, 20, 5)).collect())
    assert len(a) == 20 and a == b and not set(a) & set(other)


def test_text_searches_read_stored_vectors(spark):
    from dotsearch.plans.search_jobs import batch_search_text_queries

    assert any("corpus_index" in f for f in batch_search_text_queries(spark, data_dir("sf0.001")).inputFiles())
