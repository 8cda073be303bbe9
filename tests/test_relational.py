"""Tests for the JDBC export, using an in-process embedded database."""

from __future__ import annotations

import pytest
from offblock.session import overridden
from offblock.sources.jdbc import SETTINGS_PREFIX, Database

LOADED = [(1, 1), (2, 2), (3, 3)]


@pytest.fixture(scope="module")
def database(spark) -> Database:
    return Database.embedded(spark)


def test_connection_uses_session_config_and_omits_password_from_repr(spark):
    # Dummy credentials.
    settings = {
        "url": "jdbc:postgresql://db.invalid/flights",
        "user": "analyst",
        "password": "not-a-real-one",
    }
    with overridden(
        spark, {SETTINGS_PREFIX + key: value for key, value in settings.items()}
    ):
        database = Database.from_session(spark)
    assert {"url": database.url, **database.properties} == settings
    assert settings["password"] not in repr(database)
