import os
from pathlib import Path

import pytest

from quayside.plans.ledger import get_table_schemas
from quayside.retail import CLIENT, FEEDS, PRODUCT
from quayside.session import build_session
from quayside.sources.store import Store
from tests.helpers import table

# The tests run many tiny queries, for which the optimizing JIT compiler only adds overhead.
JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)
# Results must not depend on the session or JVM time zone, so set both to one with a DST gap.
TIME_ZONE = "Europe/Paris"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.session.timeZone": TIME_ZONE,
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{JAVA_OPTIONS} -Duser.timezone={TIME_ZONE}",
            "spark.buffer.pageSize": "1m",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def store(spark, tmp_path) -> Store:
    """Return a store with empty retail tables."""
    empty_store = Store(spark, str(tmp_path / "store"))
    empty_store.create(get_table_schemas(FEEDS))
    return empty_store


@pytest.fixture
def shop(spark, store) -> Store:
    """Return a store seeded with client "c", two active rows for product "p", and expired product "gone"."""
    products = [
        ("p", "name", 1, 2, "s", -5, 1),
        ("p", "other", 1, 2, "s", -5, 1),
        ("gone", "name", 1, 2, "s", -5, 0),
    ]
    client = ("c", "n", "g", None, "t", "p", "r", "k", -5, 1)
    store.replace_all(
        {
            PRODUCT.table: table(spark, PRODUCT, products),
            CLIENT.table: table(spark, CLIENT, [client]),
        }
    )
    return store


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_conf = {}

    def set_conf(settings):
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
