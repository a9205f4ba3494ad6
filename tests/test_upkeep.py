"""Upkeep of stored tables: songplays after catalog changes, and erased users."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from encore.plans import rematch
from tests.compare import assert_same, rows
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_songplays_after_a_catalog_change_equal_a_rebuild(spark, scale):
    assert_same(rematch.catalog_lookup_refresh(spark, data_dir(scale)), rematch.CATALOG_LOOKUP_REFRESH_SQL, data_dir(scale))
