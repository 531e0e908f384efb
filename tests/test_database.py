"""Database tests that run against an embedded database in the Spark session's process. No server is started."""

import pytest
from quayside.sources.database import SETTINGS_PREFIX, Database, Table
from tests.helpers import deliver, records, table


def test_reads_connection_settings_from_spark_config(spark, configure):
    # The URL and password are dummy values.
    settings = {
        "url": "jdbc:example://db.invalid/ods",
        "user": "etl",
        "password": "made-up",
        "connections": 3,
    }
    configure({SETTINGS_PREFIX + name: value for name, value in settings.items()})
    db = Database.from_settings(spark)
    assert (db.url, db.connections) == (settings["url"], 3)
    assert db.properties == {"user": "etl", "password": "made-up"}
    assert "made-up" not in repr(db)
