import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table with an extra column whose name other steps also use."""
    def make(texts, **extra):
        rows = [(i, t, "en", "made-up", i) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n long").repartition(3)
    return make
