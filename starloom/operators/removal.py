"""Remove rows from a stored Parquet table without writing all of it again.

Only the folders that hold such rows are replaced. What remains in them is
completed elsewhere first and noted as staged, so a run that stops while it
replaces folders loses nothing: the next one finishes its work.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from itertools import takewhile
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.loads import period_refresh, read_if_stored
from starloom.sinks import parquet_overwrite

STAGED = "change string, folder string, emptied boolean"


def folders_of(rows: DataFrame) -> set[str]:
    """The folders whose Parquet files hold ``rows``."""
    folder = F.regexp_replace("_metadata.file_path", "/[^/]*$", "")
    return {unquote(r[0]) for r in rows.select(folder).distinct().collect()}


def remove_rows(spark: SparkSession, path: str, listed: Column, work: str) -> set[str]:
    """Remove the rows for which ``listed`` is true from the table at ``path``; returns the folders written again.

    A table without partition folders is one folder. After a stop, call again
    with the same ``work``. Rows for which ``listed`` is null stay.
    """
    finish_removal(spark, path, work)
    listed = F.coalesce(listed, F.lit(False))
    stored = spark.read.parquet(path)
    folders = folders_of(stored.where(listed))
    if folders:
        rows = spark.read.schema(stored.schema).option("basePath", path).parquet(*sorted(folders)).where(~listed)
        held = folders_of(rows)
        change = uuid.uuid4().hex
        rows.write.parquet(f"{work}/{change}")
        staged = spark.createDataFrame([(change, f, f not in held) for f in sorted(folders)], STAGED)
        staged.coalesce(1).write.mode("append").parquet(f"{work}/staged")  # one file: all of it is there or nothing
        finish_removal(spark, path, work)
    return folders


def finish_removal(spark: SparkSession, path: str, work: str) -> None:
    """Put the remaining rows that a stopped run completed under ``work`` in place."""
    staged = read_if_stored(spark, f"{work}/staged", spark.createDataFrame([], STAGED).schema)
    if staged is None:
        return
    finished = read_if_stored(spark, f"{work}/finished", staged.select("change").schema)
    if finished is not None:
        staged = staged.join(finished, "change", "left_anti")
    folders = staged.collect()
    for change in {r.change for r in folders}:
        own = [r for r in folders if r.change == change]
        _replace(spark.read.parquet(f"{work}/{change}"), path, [r.folder for r in own], [r.folder for r in own if r.emptied])
        spark.createDataFrame([(change,)], "change string").coalesce(1).write.mode("append").parquet(f"{work}/finished")


def _replace(rows: DataFrame, path: str, folders: Sequence[str], emptied: Sequence[str]) -> None:
    names = [part.partition("=")[0] for part in reversed(folders[0].split("/"))]
    by = list(takewhile(lambda name: name in rows.columns, names))[::-1]
    if not by:
        parquet_overwrite(rows, path)
        return
    period_refresh(rows, path, by)
    for folder in emptied:  # a refresh leaves folders alone for which it has no rows
        parquet_overwrite(rows.drop(*by).limit(0), folder)
