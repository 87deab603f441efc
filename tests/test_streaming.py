"""Streaming jobs equal their batch counterparts, also when stopped and resumed.

The table is split into several files that arrive in two waves; the second run
reuses the first run's state folder, as a restarted job would.
"""

import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from compare import compare
from spark_fixtures import data_dir
from dotsearch.operators.alerts import better_matches
from dotsearch.plans import articles, index_jobs, query_log, search_jobs
from dotsearch.sources import tables
from dotsearch.streaming import jobs

SF = "sf0.01"


def _split(table_path: str, out_dir: str, name: str, parts: int, order_by: str | None = None,
           reverse: bool = False) -> list[str]:
    t = pq.read_table(table_path)
    if order_by:
        t = t.sort_by([(order_by, "descending" if reverse else "ascending")])
    n = t.num_rows
    paths = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        p = os.path.join(out_dir, f"{name}-{i:03d}.parquet")
        pq.write_table(t.slice(lo, hi - lo), p)
        paths.append(p)
    return paths


def _stage(src_folder, name, scratch, parts, **kw):
    staged = os.path.join(scratch, "split")
    os.makedirs(staged, exist_ok=True)
    all_files = _split(f"{src_folder}/{name}.parquet", staged, name, parts, **kw)
    # the source folder fills in two waves: half the files, then the rest
    wave1 = os.path.join(scratch, "in")
    os.makedirs(wave1, exist_ok=True)
    return all_files, wave1


def _arrive(files, folder):
    for f in files:
        os.link(f, os.path.join(folder, os.path.basename(f)))


def _stream(spark, folder, name):
    return tables.stream(spark, folder, name, max_files_per_trigger=1)


def test_upsert_stream_resumes_and_equals_batch(spark, scratch):
    src = data_dir(SF)
    files, inbox = _stage(src, "vector_updates", scratch, 6, order_by="queued_at")
    state = os.path.join(scratch, "state")
    _arrive(files[:3], inbox)
    jobs.run_upsert_stream(_stream(spark, inbox, "vector_updates"), state)
    _arrive(files[3:], inbox)
    jobs.run_upsert_stream(_stream(spark, inbox, "vector_updates"), state)
    # a third run with nothing new must change nothing
    jobs.run_upsert_stream(_stream(spark, inbox, "vector_updates"), state)
    got = jobs.upsert_stream_result(spark, state, index_jobs.base_index(spark, src)).toPandas()
    want = index_jobs.changed_index(spark, src).toPandas()
    assert not compare(got, want, ["id"])
    q = jobs.upsert_stream_quarantine(spark, state).toPandas()
    want_q = index_jobs.ignored_messages(tables.load(spark, src, "vector_updates")).toPandas()
    assert not compare(q, want_q, ["update_id"])


def test_upsert_stream_late_old_message_changes_nothing(spark, scratch):
    src = data_dir(SF)
    # newest versions first: every later file is older news
    files, inbox = _stage(src, "vector_updates", scratch, 4, order_by="seq", reverse=True)
    state = os.path.join(scratch, "state")
    _arrive(files, inbox)
    jobs.run_upsert_stream(_stream(spark, inbox, "vector_updates"), state)
    got = jobs.upsert_stream_result(spark, state, index_jobs.base_index(spark, src)).toPandas()
    want = index_jobs.changed_index(spark, src).toPandas()
    assert not compare(got, want, ["id"])


def test_article_stream_equals_post_keyed_index(spark, scratch):
    src = data_dir(SF)
    # latest listings arrive first, earlier listings of the same post later
    files, inbox = _stage(src, "articles", scratch, 5, order_by="line_no", reverse=True)
    state = os.path.join(scratch, "state")
    _arrive(files[:2], inbox)
    jobs.run_article_stream(_stream(spark, inbox, "articles"), state)
    _arrive(files[2:], inbox)
    jobs.run_article_stream(_stream(spark, inbox, "articles"), state)
    got = jobs.article_stream_result(spark, state).toPandas()
    want = articles.post_keyed_records(tables.load(spark, src, "articles")).select(
        "id", "values", "meta_title").toPandas()
    assert not compare(got, want, ["id"])


def test_search_stream_answers_each_query_once(spark, scratch):
    src = data_dir(SF)
    files, inbox = _stage(src, "search_queries", scratch, 4, order_by="asked_at")
    state = os.path.join(scratch, "state")
    index = index_jobs.base_index(spark, src)
    _arrive(files[:2], inbox)
    jobs.run_search_stream(_stream(spark, inbox, "search_queries"), index, state)
    _arrive(files[2:], inbox)
    jobs.run_search_stream(_stream(spark, inbox, "search_queries"), index, state)
    jobs.run_search_stream(_stream(spark, inbox, "search_queries"), index, state)
    got = jobs.search_stream_result(spark, state).toPandas()
    want = search_jobs.batch_search_queries(spark, src).toPandas()
    assert not got.duplicated(["query_id", "rank"]).any()
    assert not compare(got, want, ["query_id", "rank"])


def test_hourly_count_stream_keeps_late_rows(spark, scratch):
    src = data_dir(SF)
    # arrival order opposite to event time: every row after the first file is "late"
    files, inbox = _stage(src, "search_queries", scratch, 4, order_by="asked_at", reverse=True)
    state = os.path.join(scratch, "state")
    _arrive(files[:1], inbox)
    jobs.run_hourly_count_stream(_stream(spark, inbox, "search_queries"), state)
    _arrive(files[1:], inbox)
    jobs.run_hourly_count_stream(_stream(spark, inbox, "search_queries"), state)
    got = jobs.hourly_count_result(spark, state).toPandas()
    q = tables.load(spark, src, "search_queries")
    want = q.groupBy(query_log.utc_hour("asked_at").alias("hour_start"), "client").count().withColumnRenamed(
        "count", "n_queries").toPandas()
    assert not compare(got, want, ["hour_start", "client"])


@pytest.mark.parametrize("name", ["stream_upsert_vectors", "stream_query_counts_by_hour"])
def test_registered_stream_jobs_read_the_table_folder(spark, name):
    out = getattr(jobs, name)(spark, data_dir("sf0.001")).toPandas()
    assert len(out) > 0
    assert isinstance(out, pd.DataFrame)


def test_upsert_stream_fails_on_conflicting_versions(spark, scratch):
    inbox = os.path.join(scratch, "in")
    os.makedirs(inbox)
    schema = spark.read.parquet(f"{data_dir(SF)}/vector_updates.parquet").schema
    rows = [(1, 7, "upsert", 3, [0.1] * 384, "a"), (2, 7, "upsert", 3, [0.2] * 384, "b")]
    import datetime as dt

    now = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(u, p, o, s, v, t, now, now) for u, p, o, s, v, t in rows], schema)
    df.filter("update_id = 1").coalesce(1).write.parquet(os.path.join(scratch, "a"))
    df.filter("update_id = 2").coalesce(1).write.parquet(os.path.join(scratch, "b"))
    for i, part in enumerate(("a", "b")):
        for f in os.listdir(os.path.join(scratch, part)):
            if f.endswith(".parquet"):
                os.link(os.path.join(scratch, part, f), os.path.join(inbox, f"vector_updates-{i}.parquet"))
    with pytest.raises(Exception, match="conflicting"):
        jobs.run_upsert_stream(_stream(spark, inbox, "vector_updates"), os.path.join(scratch, "state"))


def _forget_last_batch(checkpoint):
    """Leave the stream as if it had stopped after writing its last micro-batch, before noting that."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def test_repeated_batches_change_nothing(spark, scratch):
    src = data_dir(SF)
    files, inbox = _stage(src, "vector_updates", scratch, 3, order_by="queued_at")
    _arrive(files, inbox)
    state = os.path.join(scratch, "state-upsert")
    jobs.run_upsert_stream(_stream(spark, inbox, "vector_updates"), state)
    before = len(os.listdir(os.path.join(state, "versions")))
    for checkpoint in ("checkpoint-versions", "checkpoint-quarantine"):
        _forget_last_batch(os.path.join(state, checkpoint))
    jobs.run_upsert_stream(_stream(spark, inbox, "vector_updates"), state)
    assert len(os.listdir(os.path.join(state, "versions"))) > before
    got = jobs.upsert_stream_result(spark, state, index_jobs.base_index(spark, src)).toPandas()
    assert not compare(got, index_jobs.changed_index(spark, src).toPandas(), ["id"])
    q = jobs.upsert_stream_quarantine(spark, state).toPandas()
    want_q = index_jobs.ignored_messages(tables.load(spark, src, "vector_updates")).toPandas()
    assert not compare(q, want_q, ["update_id"])

    files, inbox = _stage(src, "search_queries", os.path.join(scratch, "q"), 2, order_by="asked_at")
    _arrive(files, inbox)
    state = os.path.join(scratch, "state-search")
    index = index_jobs.base_index(spark, src)
    jobs.run_search_stream(_stream(spark, inbox, "search_queries"), index, state)
    _forget_last_batch(os.path.join(state, "checkpoint"))
    jobs.run_search_stream(_stream(spark, inbox, "search_queries"), index, state)
    got = jobs.search_stream_result(spark, state).toPandas()
    assert not compare(got, search_jobs.batch_search_queries(spark, src).toPandas(), ["query_id", "rank"])


def test_alerts_equal_a_plain_comparison_and_survive_a_stop(spark, scratch):
    src = data_dir(SF)
    queries = search_jobs.valid_queries(spark, src).toPandas()
    index = np.stack(index_jobs.base_index(spark, src).toPandas()["values"]).astype(float)
    asked = np.stack(queries["qvec"]).astype(float)
    bars = np.sort(np.round(asked @ index.T, 6), axis=1)[:, -5]
    feed = tables.load(spark, src, "vector_updates").dropDuplicates(["update_id"]).filter("op = 'upsert'").toPandas()
    want = {}
    for m in feed.itertuples():
        if m.vec is not None and len(m.vec) == 384 and np.isfinite(np.array(m.vec, float)).all():
            scores = asked @ np.array(m.vec, float)
            for q in np.flatnonzero(np.round(scores, 6) > bars):
                want[queries["query_id"][q], m.update_id] = (m.post_id, m.meta_title, scores[q])
    files, inbox = _stage(src, "vector_updates", scratch, 4, order_by="seq", reverse=True)
    state = os.path.join(scratch, "state")
    saved = jobs.saved_searches(index_jobs.base_index(spark, src), search_jobs.valid_queries(spark, src)).persist()
    _arrive(files[:2], inbox)
    jobs.run_alert_stream(_stream(spark, inbox, "vector_updates"), saved, state)
    _forget_last_batch(os.path.join(state, "checkpoint"))
    _arrive(files[2:], inbox)
    jobs.run_alert_stream(_stream(spark, inbox, "vector_updates"), saved, state)
    rows = jobs.alert_stream_result(spark, state).collect()
    assert len(rows) == len(want) > 0
    for r in rows:
        post, title, score = want[r.query_id, r.update_id]
        assert (r.post_id, r.meta_title) == (post, title) and abs(r.score - score) < 1e-9


def test_searches_with_few_matches_alert_on_any_article(spark):
    message = spark.createDataFrame([(1, 7, None, [1.0, 0.0]), (2, 8, "b", [-1.0, 0.0])],
                                    "update_id long, post_id long, meta_title string, vec array<float>")
    saved = spark.createDataFrame([(1, [1.0, 0.0], None), (2, [1.0, 0.0], 1.0), (3, [1.0, 0.0], 0.5)],
                                  "query_id long, qvec array<float>, bar double")
    for block in (1, 100):
        rows = better_matches(message, saved, block_searches=block, dim=2).collect()
        assert sorted((r.query_id, r.update_id, r.score) for r in rows) == [(1, 1, 1.0), (1, 2, -1.0), (3, 1, 1.0)]
    assert better_matches(message, saved.limit(0), dim=2).count() == 0
