"""Physical plans have the intended shape: JVM expressions, pruned scans, no corpus funnel."""

import contextlib
import io

import pytest

from spark_fixtures import data_dir
from dotsearch.plans import articles, search_jobs

SF = "sf0.01"


def _plan(df, mode: str = "formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode=mode)
    return buf.getvalue()


@pytest.mark.parametrize("job", [articles.clean_text, articles.compose_text, articles.build_metadata,
                                 articles.tokenize_for_hashing, articles.article_quality_report])
def test_text_preparation_runs_without_python(spark, job):
    plan = _plan(job(spark, data_dir(SF)))
    assert "EvalPython" not in plan and "MapInArrow" not in plan and "MapInPandas" not in plan


def test_dense_ids_do_not_funnel_the_table_through_one_partition(spark):
    df = articles.assign_row_ids(spark, data_dir(SF))
    df.collect()
    text = _plan(df)
    # the rows come from the checkpointed range partitions; the only
    # single-partition exchange gathers the per-partition counts
    assert "Scan ExistingRDD" in text or "LogicalRDD" in text or "ExistingRDD" in text
    blocks = text.split("\n\n")
    singles = [b for b in blocks if "Arguments: SinglePartition" in b]
    assert singles
    for b in singles:
        inputs = [ln for ln in b.splitlines() if ln.startswith("Input")][0]
        assert "_rid_part" in inputs and "line_no" not in inputs
    assert "BroadcastHashJoin" in text


def test_search_scan_is_pruned_and_filtered(spark):
    df = search_jobs.search_top_k(spark, data_dir(SF))
    df.collect()
    formatted = _plan(df)
    assert "PushedFilters: [IsNotNull(model), EqualTo(model,minilm-l6-v2-384)]" in formatted
    assert "ReadSchema: struct<post_id:bigint,vec:array<float>,model:string,meta_title:string>" in formatted
    assert "MapInArrow" in formatted
    assert "indexed_at" not in formatted.split("ReadSchema")[1].split("\n")[0]
