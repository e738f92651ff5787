import pytest
from pyspark.sql import functions as F

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from texts or (doc_id, text) pairs, with odd extra columns."""
    def build(rows, lang=None, source="site"):
        rows = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)]
        df = spark.createDataFrame([(i, t, lang, source, len(t or "")) for i, t in rows], DOCUMENTS)
        return df.withColumns({name: F.lit("x") for name in ("key", "n", "fp", "start", "words")})
    return build
