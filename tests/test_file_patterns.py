"""Path patterns choose the same files among staged lines as Spark's reader does on disk, and drive the refresh."""

from __future__ import annotations

import os

import pytest

from encore import schemas
from encore.plans import loads
from encore.sources.globs import matching_files
from encore.sources.tables import read_landing_files
from tests.compare import assert_same
from tests.conftest import data_dir

FILES = ["a.json", "x/a.json", "x/y/a.json", "x/y/b+c.json", "x/y/_hidden.json", "x/y/z/a.json", "x/w/.a.json", "x/w/ab.json", "v/y/a.json"]


@pytest.mark.parametrize("glob", ["*", "x/*", "x/*/*", "*/*/", "x/y", "x/y/a.json", "x/[w-y]/*", "{x,v}/y/a*", "x/?/a?.json",
                                  "x/y/b+c.json", "*/y/*/"])
def test_patterns_choose_the_files_that_the_reader_takes(spark, tmp_path, glob):
    for name in FILES:
        os.makedirs(tmp_path / os.path.dirname(name), exist_ok=True)
        (tmp_path / name).write_text("{}\n")
    read = spark.read.text(f"{tmp_path}/{glob}").selectExpr("_metadata.file_path AS p").distinct().collect()
    lines = spark.createDataFrame([(name, 1, "{}") for name in FILES], schemas.LANDING_FILES)
    assert {r.path for r in matching_files(lines, glob).collect()} == {r.p.split(f"{tmp_path}/")[1] for r in read}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_refresh_from_files_matches_sql(spark, scale):
    assert_same(loads.refresh_from_files(spark, data_dir(scale)), loads.REFRESH_FROM_FILES_SQL, data_dir(scale))


def test_narrow_patterns_equal_a_tree_of_only_those_files(spark, tmp_path):
    narrow = loads.refresh_from_files(spark, data_dir("sf0.001"), "song-data/A/[AB]/*", "log_data/2024/1?/")
    lines = read_landing_files(spark, data_dir("sf0.001"))
    lines.where("path rlike '^song-data/A/[AB]/[^/]+/[^/]+$' OR path rlike '^log_data/2024/1./[^/]+$'").write.parquet(
        f"{tmp_path}/landing_files.parquet")
    assert sorted(narrow.collect()) == sorted(loads.refresh_from_files(spark, str(tmp_path)).collect())


def test_pattern_without_a_match_is_an_error(spark):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        loads.refresh_from_files(spark, data_dir("sf0.001"), song_glob="nowhere/*")
