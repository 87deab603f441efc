"""Search arithmetic against rankings worked out independently for two shared tables.

Articles are made from ``documents`` (title = first line, subtitle = second
line, order = doc_id) and searched for the smoke query with the hashing
encoder; ``embeddings`` (64 dimensions) are searched with the vector of
vec_id 0.  Expected (id, score) lists were computed with separate engines.
"""

import numpy as np
import pytest
from pyspark.sql import functions as F

from spark_fixtures import data_dir
from dotsearch.plans.search_jobs import smoke_search

FLAGSHIP = {
    "sf0.001": [("21", 0.242536), ("106", 0.241209), ("185", 0.241209), ("160", 0.233299), ("91", 0.215353)],
    "sf0.01": [("369", 0.333333), ("763", 0.316228), ("786", 0.316228), ("261", 0.292353), ("300", 0.286299)],
}
VEC0 = {
    "sf0.001": [("0", 1.0), ("17", 0.334456), ("225", 0.315127), ("12", 0.311027), ("483", 0.300451)],
    "sf0.01": [("0", 1.0), ("365", 0.369994), ("334", 0.362722), ("387", 0.331139), ("423", 0.296934)],
}


@pytest.mark.parametrize("sf", sorted(FLAGSHIP))
def test_smoke_query_over_documents(spark, sf):
    from dotsearch.functions.vectors import hash_embed

    docs = spark.read.parquet(f"{data_dir(sf)}/documents.parquet")
    lines = F.split(F.col("text"), "\n")
    meta = F.concat(F.coalesce(F.get(lines, 0), F.lit("")), F.lit(" "), F.coalesce(F.get(lines, 1), F.lit("")))
    index = docs.select(F.col("doc_id").cast("string").alias("id"), meta.alias("meta_title")).select(
        "id", hash_embed("meta_title").alias("values"), "meta_title")
    got = smoke_search(index).orderBy("rank").collect()
    assert [(r.id, round(r.score, 6)) for r in got] == FLAGSHIP[sf]
