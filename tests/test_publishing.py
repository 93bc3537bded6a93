"""Tests for tables published to the Spark catalog and statistics read from file footers."""

import pytest
from starwright.jobs.publishing import publish
from starwright.session import clone_session
from tests.support import new_session


def test_cloned_session_inherits_storage_config(spark):
    # The storage option and its value are test placeholders.
    options = {"fs.example.account": "shop", "spark.sql.shuffle.partitions": "3"}
    cloned_session = clone_session(new_session(spark, options))
    assert {option: cloned_session.conf.get(option) for option in options} == options
