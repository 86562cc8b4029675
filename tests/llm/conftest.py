import pytest

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Builds a documents table from (doc_id, text) rows made up by a test."""

    def build(rows, lang="en"):
        full = [(i, t, lang, "made-up", len(t) if t is not None else None) for i, t in rows]
        return spark.createDataFrame(full, DOCUMENT_SCHEMA)

    return build


def words(count, seed, vocabulary=5000):
    """Made-up text of `count` pseudo-random words."""
    import random

    source = random.Random(seed)
    return " ".join(f"w{source.randrange(vocabulary)}" for _ in range(count))
