"""The pipeline from documents to packed sequences, on a small table made up for the test."""

import pytest

import corpus_pipeline
from test_documents import ODD, prose

ITEM = "what was said about the matter by the people who had been there from the first day to the last one"


@pytest.fixture()
def folder(spark, make_docs, scratch):
    """Writes documents and a benchmark as tables; returns their folder."""
    def write(texts):
        columns = ["doc_id", "text", "lang", "source", "n_chars"]
        docs = make_docs(texts).select(*columns)
        docs.unionByName(docs.filter("doc_id % 7 = 0")).write.parquet(f"{scratch}/documents.parquet")
        spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
        return scratch
    return write


def test_the_pipeline_packs_each_clean_document_once(spark, folder):
    clean = [prose(i).replace(" ", "\r\n", 3) for i in range(30)]
    packed = corpus_pipeline.run(spark, folder([*clean, clean[4], prose(90) + " " + ITEM, *ODD])).toPandas()
    assert sorted(packed["doc_id"]) == list(range(30))


def test_the_pipeline_on_an_empty_table(spark, folder):
    assert corpus_pipeline.run(spark, folder([])).count() == 0
