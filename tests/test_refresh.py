"""Stored tables that follow their inputs: partitions replaced one by one, and tables made again after a change."""

from __future__ import annotations

import shutil

import pyarrow.parquet as pq
import pytest

from podium.jobs import tables
from podium.sources.catalog import Workspace


@pytest.fixture
def study(spark, tmp_path):
    return Workspace(spark, "podium_refresh_test", root=str(tmp_path))


def test_schema_is_that_of_a_fact_with_rows(spark, sf0001):
    Workspace(spark, "podium").drop("fact")
    tables.describe_fact_schema(spark, sf0001)
    assert spark.table("podium.fact").count() > 0
