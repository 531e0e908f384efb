import pytest

from tests.llm.corpora import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, create_corpus


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure({"spark.sql.shuffle.partitions": 3})


@pytest.fixture
def odd(spark):
    """Return an edge-case corpus.

    It has nulls in every corpus column, empty and long texts, duplicate rows and IDs, and extra
    columns whose names collide with those the operators use.
    """
    return create_corpus(spark, EDGE_CASE_ROWS).selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


@pytest.fixture
def empty(spark):
    return create_corpus(spark, [])
