"""Staged-table jobs against a plain-Python computation over the same rows."""

import ast

import numpy as np
import pandas as pd
import pytest

from spark_fixtures import data_dir
from dotsearch.operators.embed import py_hash_vector
from dotsearch.plans import staged_jobs


def _python_decode(cell):
    if cell is None:
        return "null", None
    try:
        node = ast.parse(cell, mode="eval").body
    except SyntaxError:
        return "invalid", None
    if not isinstance(node, ast.Dict):
        return "invalid", None
    d = {}
    for k, v in zip(node.keys, node.values):
        if not (isinstance(k, ast.Constant) and isinstance(k.value, str)):
            return "invalid", None
        if not (isinstance(v, ast.Constant) and isinstance(v.value, str)):
            return "invalid", None
        d[k.value] = v.value
    return ("ok", d["title"]) if "title" in d else ("invalid", None)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_decode_extract_and_rebuild_match_python(spark, sf):
    folder = data_dir(sf)
    staged = pd.read_parquet(f"{folder}/staged_posts.parquet")
    want = {r.id: _python_decode(None if pd.isna(r.metadata) else r.metadata) for r in staged.itertuples()}

    dec = staged_jobs.decode_metadata(spark, folder).toPandas()
    assert len(dec) == len(staged)
    for r in dec.itertuples():
        assert (r.status, None if pd.isna(r.title) else r.title) == want[r.id]

    ext = staged_jobs.extract_text(spark, folder).toPandas()
    ok = {i: t for i, (s, t) in want.items() if s == "ok"}
    assert dict(zip(ext["id"], ext["text"])) == ok

    built = staged_jobs.build_index_full_refresh(spark, folder).toPandas()
    assert sorted(built["id"]) == sorted(ok)
    for r in built.itertuples():
        assert r.meta_title == ok[r.id]
        np.testing.assert_allclose(np.asarray(r.values, dtype=np.float32), py_hash_vector(ok[r.id]), atol=1e-7)
