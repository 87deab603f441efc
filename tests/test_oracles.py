"""Every job that has an SQL statement of its result returns the same rows as that SQL."""

import os

import pytest

from compare import compare, duckdb_rows
from spark_fixtures import data_dir
from dotsearch.plans import articles, index_jobs, query_log, search_jobs, staged_jobs
from dotsearch.plans.oracles import all_oracles

JOBS = {
    "clean_text": articles.clean_text,
    "compose_text": articles.compose_text,
    "build_metadata": articles.build_metadata,
    "assign_row_ids": articles.assign_row_ids,
    "prepare_articles": articles.prepare_articles,
    "prepare_articles_nan_compat": articles.prepare_articles_nan_compat,
    "write_staged": articles.write_staged,
    "staging_roundtrip_csv": articles.staging_roundtrip_csv,
    "latest_article_per_post": articles.latest_article_per_post,
    "exact_duplicate_articles": articles.exact_duplicate_articles,
    "article_quality_report": articles.article_quality_report,
    "tokenize_for_hashing": articles.tokenize_for_hashing,
    "embed_text": articles.embed_text,
    "build_post_keyed_index": articles.build_post_keyed_index,
    "stale_index_entries": articles.stale_index_entries,
    "reindex_changed_articles": articles.reindex_changed_articles,
    "index_coverage_by_publication": articles.index_coverage_by_publication,
    "index_freshness_by_publication": articles.index_freshness_by_publication,
    "read_staged": staged_jobs.read_staged,
    "load_stats": staged_jobs.load_stats,
    "build_records": index_jobs.build_records,
    "check_vectors": index_jobs.check_vectors,
    "vector_quality_report": index_jobs.vector_quality_report,
    "replace_index": index_jobs.replace_index,
    "upsert_vectors": index_jobs.upsert_vectors,
    "incremental_upsert_from_updates": index_jobs.incremental_upsert_from_updates,
    "index_as_of": index_jobs.index_as_of,
    "index_version_diff": index_jobs.index_version_diff,
    "quarantine_bad_updates": index_jobs.quarantine_bad_updates,
    "late_updates": index_jobs.late_updates,
    "search_top_k": search_jobs.search_top_k,
    "hybrid_search_top5": search_jobs.hybrid_search_top5,
    "batch_search_queries": search_jobs.batch_search_queries,
    "format_matches": search_jobs.format_matches,
    "score_dot_product": search_jobs.score_dot_product,
    "consolidate_judgments": search_jobs.consolidate_judgments,
    "search_quality_at_k": search_jobs.search_quality_at_k,
    "filtered_search_by_publication": search_jobs.filtered_search_by_publication,
    "search_flagship": search_jobs.search_flagship,
    "embed_queries": search_jobs.embed_queries,
    "batch_search_text_queries": search_jobs.batch_search_text_queries,
    "replay_queries_after_update": search_jobs.replay_queries_after_update,
    "similar_posts_top5": search_jobs.similar_posts_top5,
    "near_duplicate_pairs": search_jobs.near_duplicate_pairs,
    "query_volume_by_hour": query_log.query_volume_by_hour,
    "top_query_texts": query_log.top_query_texts,
}

KEYS = {
    "search_flagship": ["rank"],
}


@pytest.mark.parametrize("name", sorted(all_oracles()))
@pytest.mark.parametrize("sf", [s for s in os.environ.get("ORACLE_SCALES", "sf0.01,odd").split(",") if s])
def test_job_matches_its_sql(spark, name, sf):
    folder = data_dir(sf)
    got = JOBS[name](spark, folder).toPandas()
    want = duckdb_rows(folder, all_oracles()[name])
    problems = compare(got, want, KEYS.get(name))
    assert not problems, "\n".join(problems)
