"""The weekly rebuild: download -> prepared table -> staged -> index -> smoke search.

``weekly_rebuild`` runs the whole chain once.  Each step is retried once after
a delay (five minutes by default) and a failure anywhere leaves the previous
index current, because the new index version is only marked valid after it
has been written and checked.  ``Schedule.due_slot`` says which weekly slot to run
without back-filling missed weeks; any scheduler can call it.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dotsearch.operators.embed import Encoder, HashingEncoder
from dotsearch.operators.prepare import clean_text, prepare_articles
from dotsearch.plans.search_jobs import SMOKE_QUERY, smoke_search
from dotsearch.sources import staging
from dotsearch.sources.articles_csv import count_lines, read_articles, read_plain_download
from dotsearch.sources.fs import checkpointed
from dotsearch.sources.index_store import IndexInfo, VectorIndex
from dotsearch.sources.tables import PREPARED_SCHEMA_DDL

log = logging.getLogger(__name__)
T = TypeVar("T")


@dataclass(frozen=True)
class Schedule:
    """Every ``every`` from ``start``; only the latest due slot runs (no back-fill)."""

    start: dt.datetime = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)
    every: dt.timedelta = dt.timedelta(days=7)
    retries: int = 1
    retry_delay: dt.timedelta = dt.timedelta(minutes=5)

    def due_slot(self, last_run: dt.datetime | None, now: dt.datetime) -> dt.datetime | None:
        """The slot to run now, or None: missed earlier slots are skipped, not replayed."""
        if now < self.start:
            return None
        n = int((now - self.start) / self.every)
        slot = self.start + n * self.every
        if last_run is not None and last_run >= slot:
            return None
        return slot


def with_retries(step: Callable[[], T], name: str, retries: int = 1, delay_s: float = 300.0,
                 sleep: Callable[[float], None] = time.sleep) -> T:
    """Run ``step``; on failure wait ``delay_s`` and try again, ``retries`` times."""
    attempt = 0
    while True:
        try:
            return step()
        except Exception:
            if attempt >= retries:
                raise
            attempt += 1
            log.warning("step %s failed; retry %d of %d in %.0f s", name, attempt, retries, delay_s)
            sleep(delay_s)


def prepare_download(spark: SparkSession, download: str | DataFrame, staging_location: str,
                     missing: str = "", schedule: Schedule = Schedule(),
                     sleep: Callable[[float], None] = time.sleep) -> tuple[int | None, str, DataFrame]:
    """Read (and line-count) the download, prepare it and stage it.

    Returns (physical lines or None for a table, staged folder, the staged table
    as readers see it).
    """
    delay = schedule.retry_delay.total_seconds()
    lines = None
    if isinstance(download, str):
        lines = with_retries(lambda: int(count_lines(spark, download).first()["lines"]), "count_lines",
                             schedule.retries, delay, sleep)
        log.info("download %s has %d lines", download, lines)

    def stage() -> str:
        articles = read_articles(spark, download) if isinstance(download, str) else download
        return staging.write_staged(prepare_articles(articles, missing=missing), staging_location)

    staged_at = with_retries(stage, "prepare_and_stage", schedule.retries, delay, sleep)
    staged = staging.read_staged(spark, staging_location, PREPARED_SCHEMA_DDL,
                                 text_cols=("title", "subtitle", "meta_title"))
    return lines, staged_at, staged


def prepare_plain_download(spark: SparkSession, download: str, staging_location: str) -> DataFrame:
    """Prepare and stage a CSV download with any columns beside title and subtitle.

    Columns: id (position in file order), title, subtitle, meta_title, then the
    download's other columns as text.  Returns the staged table as readers see it.
    """
    text = ("title", "subtitle", "meta_title")
    rows = clean_text(read_plain_download(spark, download)).withColumn("meta_title", F.concat_ws(" ", "title", "subtitle"))
    prepared = rows.select("id", *text, *[F.col(f"`{c}`") for c in rows.columns if c not in ("id", *text)])
    staging.write_staged(prepared, staging_location)
    return staging.read_staged(spark, staging_location, prepared.schema, text_cols=text)


@dataclass
class RebuildReport:
    download_lines: int | None
    prepared_rows: int
    staged_at: str
    index: IndexInfo
    matches: DataFrame


def weekly_rebuild(spark: SparkSession, download: str | DataFrame, staging_location: str, index_root: str,
                   *, encoder: Encoder | None = None, query: str = SMOKE_QUERY, k: int = 5,
                   schedule: Schedule = Schedule(), sleep: Callable[[float], None] = time.sleep) -> RebuildReport:
    """Run one weekly rebuild.

    ``download``: a CSV path (read with the article schema, physical lines
    counted) or an already loaded article DataFrame.  The prepared table is
    staged, read back and embedded into a new index version, which becomes
    current only after validation.  Returns the report with the smoke search
    matches (rank, id, score, preview) over the new index.
    """
    enc = encoder or HashingEncoder()
    delay = schedule.retry_delay.total_seconds()

    def retried(step, name):
        return with_retries(step, name, schedule.retries, delay, sleep)

    lines, staged_at, staged = prepare_download(spark, download, staging_location, schedule=schedule, sleep=sleep)
    index = VectorIndex(spark, index_root)

    def build() -> IndexInfo:
        records = staged.select("id", enc.column("meta_title").alias("values"), "meta_title")
        return index.write_version(records, encoder=enc.name, dim=enc.dim)

    info = retried(build, "build_index")
    log.info("index %s: %d records loaded in %d batches of 100", info.version, info.records, info.batches)
    current = index.read()
    matches = retried(lambda: checkpointed(smoke_search(current, query, k)), "search")
    return RebuildReport(lines, info.records, staged_at, info, matches)


def rebuild_from_table(spark: SparkSession, articles: DataFrame, work_root: str) -> DataFrame:
    """The weekly rebuild over an article table; returns the smoke search matches."""
    report = weekly_rebuild(spark, articles, f"{work_root}/staging", f"{work_root}/index")
    return report.matches.select("rank", "id", "score", "preview").withColumn(
        "rank", F.col("rank").cast("int")
    )


__all__ = ["RebuildReport", "Schedule", "prepare_download", "prepare_plain_download", "rebuild_from_table", "weekly_rebuild", "with_retries"]
