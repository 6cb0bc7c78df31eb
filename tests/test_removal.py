"""Removing rows from stored tables: untouched folders, emptied folders, and runs that stop half-way."""

from __future__ import annotations

from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from starloom.jobs import erasure
from starloom.operators import removal
from starloom.session import work_dir
from tests.helpers import normalise

ROWS = [(1, "a b/%", 1), (2, "a b/%", 2), (3, "c", 1), (4, None, 2), (5, None, None), (5, None, None), (6, "d", 2), (7, "e=f", 1)]


def _stored(spark, base, by):
    spark.createDataFrame(ROWS, "id int, place string, who int").repartition(3).write.partitionBy(*by).parquet(f"{base}/t")
    return f"{base}/t"


def _rows(spark, path):
    return normalise(tuple(r) for r in spark.read.parquet(path).select("id", "place", "who").collect())


def _files(spark, path):
    return {r[0] for r in spark.read.parquet(path).select("_metadata.file_path").distinct().collect()}


@pytest.mark.parametrize("by", [[], ["place"], ["place", "id"]])
def test_only_folders_with_removed_rows_change(spark, by):
    base = work_dir(spark, "test-removal")
    path = _stored(spark, base, by)
    before = _files(spark, path)
    changed = removal.remove_rows(spark, path, F.col("who") == 1, f"{base}/work")
    assert _rows(spark, path) == normalise(r for r in ROWS if r[2] != 1)
    assert len(changed) == (3 if by else 1)
    untouched = {f for f in before if unquote(f.rpartition("/")[0]) not in changed}
    assert len({f.rpartition("/")[0] for f in untouched}) == {0: 0, 1: 2, 2: 4}[len(by)]
    assert untouched <= _files(spark, path)
    assert removal.remove_rows(spark, path, F.col("who") == 1, f"{base}/work") == set()


@pytest.mark.parametrize("by", [[], ["place"]])
def test_a_stopped_removal_is_finished_by_the_next(spark, monkeypatch, by):
    base = work_dir(spark, "test-stopped")
    path = _stored(spark, base, by)

    def stop(rows, path, folders, emptied):
        # The worst moment: the old rows of the folders are gone, the new ones not there yet.
        for folder in folders:
            spark.read.schema("id int").parquet(folder).limit(0).write.mode("overwrite").parquet(folder)
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(removal, "_replace", stop)
        with pytest.raises(KeyboardInterrupt):
            removal.remove_rows(spark, path, F.col("who") == 1, f"{base}/work")
    assert len(_rows(spark, path) if by else []) < len(ROWS) - 3
    removal.remove_rows(spark, path, F.col("who") == 1, f"{base}/work")
    assert _rows(spark, path) == normalise(r for r in ROWS if r[2] != 1)


def test_listeners_are_searched_in_their_own_folder(spark):
    base = work_dir(spark, "test-groups")
    users = spark.range(100).select(F.col("id").cast("int").alias("user_id")).unionByName(spark.createDataFrame([(None,)], "user_id int"))
    erasure.store_by_listener(users, "users", f"{base}/users", 5)
    before = _files(spark, f"{base}/users")
    report = erasure.erase_listeners(spark, {"users": f"{base}/users"}, [7, 1000], f"{base}/work", 5).first()
    assert tuple(report) == ("users", 101, 1, 100)
    folders = {f.rpartition("/")[0] for f in before - _files(spark, f"{base}/users")}
    assert len(folders) == 1
    assert spark.read.parquet(f"{base}/users").where("user_id is null").count() == 1
