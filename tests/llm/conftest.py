import os
import sys

for p in (os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))),
          os.path.dirname(os.path.dirname(os.path.abspath(__file__)))):
    if p not in sys.path:
        sys.path.insert(0, p)

import pytest

from spark_fixtures import data_dir, scratch, spark

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string, band string, record string"


@pytest.fixture()
def make_docs(spark):
    """Documents made up for a test, with columns that clash with the operators' own names."""
    def make(texts, lang="en", source="a"):
        rows = [(i, t, lang, source, len(t or ""), "w", "b", "r") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOC_SCHEMA)
    return make
