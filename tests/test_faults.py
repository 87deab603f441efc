"""Late messages, odd cells, failing steps and tables stored as folders."""

import os

import pytest
from pyspark.sql import functions as F

from dotsearch.functions.metadata import parse_literal_dict
from dotsearch.operators.similarity import connected_components
from dotsearch.plans import index_jobs, weekly
from dotsearch.sources import fs, tables
from dotsearch.streaming import jobs
from spark_fixtures import data_dir


def test_bad_messages_that_arrive_newest_first_are_all_quarantined(spark, scratch):
    updates = tables.load(spark, data_dir("sf0.01"), "vector_updates")
    bad = index_jobs.ignored_messages(updates).select("update_id").distinct()
    rows = updates.join(bad, "update_id").dropDuplicates(["update_id"]).select(updates.columns).orderBy(F.desc("queued_at"))
    rows = rows.limit(3).collect()
    source, state = os.path.join(scratch, "in"), os.path.join(scratch, "state")
    for n, row in enumerate(rows):
        spark.createDataFrame([row], updates.schema).coalesce(1).write.mode("append").parquet(f"{source}/vector_updates-{n}.parquet")
        jobs.run_upsert_stream(tables.stream(spark, source, "vector_updates"), state)
    assert {r.update_id for r in jobs.upsert_stream_quarantine(spark, state).collect()} == {r.update_id for r in rows}


def test_a_table_stored_as_a_folder_streams_like_a_file(spark, scratch):
    source = data_dir("sf0.01")
    tables.load(spark, source, "vector_updates").repartition(3).write.parquet(f"{scratch}/vector_updates.parquet")
    counts = []
    for folder in (source, scratch):
        query = tables.stream(spark, folder, "vector_updates").writeStream.format("memory").queryName(
            f"updates_{len(counts)}").trigger(availableNow=True).start()
        query.awaitTermination()
        counts.append(spark.table(f"updates_{len(counts)}").count())
    assert counts[0] == counts[1] > 0


@pytest.mark.parametrize("cell, status", [(r"{'title': '\ud83d'}", "invalid"), (" \t{'title': 'a'}", "ok"), ("{'title': f'a'}", "invalid")])
def test_metadata_cells(cell, status):
    assert parse_literal_dict(cell)[0] == status


def test_a_failing_read_is_retried_once(spark, scratch):
    waits = []
    with pytest.raises(Exception):
        weekly.prepare_download(spark, tables.load(spark, data_dir("sf0.01"), "articles").drop("title"), scratch, sleep=waits.append)
    assert waits == [300.0]


def test_marker_files_are_whole_or_absent(spark, scratch):
    fs.write_text(spark, f"{scratch}/m/a", "one")
    with pytest.raises(FileExistsError):
        fs.write_text(spark, f"{scratch}/m/a", "two")
    assert fs.list_names(spark, f"{scratch}/m") == ["a"] and fs.read_text(spark, f"{scratch}/m/a") == "one"


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 200).select((F.col("id") - 1).alias("src"), F.col("id").alias("dst"))
    assert {r.component for r in connected_components(edges).collect()} == {0}
