"""Append-only and replaced Parquet tables in the shared workspace.

Plain Parquet has no MERGE, so every write goes to a folder of its own: appends
land in ``<table>/load_run=<id>``, replacements in a new folder that readers are switched to
by a manifest, a small numbered file that lists the folders of all tables. A job never
overwrites the folder it reads from.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.workspace import run_id

RUN_COLUMN = "load_run"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders right below ``path``, in order; none if it does not exist."""
    fs, jpath = _fs(spark, path)
    found = fs.listStatus(jpath) if fs.exists(jpath) else []
    return sorted(status.getPath().getName() for status in found if status.isDirectory())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a pointer or marker) through the cluster file system."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def append(df: DataFrame, table: str, run: str | None = None) -> str:
    """Append ``df`` as a new run partition of ``table``; returns the run id."""
    run = run or run_id()
    df.write.mode("errorifexists").parquet(f"{table}/{RUN_COLUMN}={run}")
    return run


def read_appended(spark: SparkSession, table: str, schema: str,
                  run: str | None = None) -> DataFrame | None:
    """Rows appended to ``table`` (all runs, or one), without the run column;
    None when nothing was ever appended."""
    if not exists(spark, table):
        return None
    df = spark.read.schema(f"{schema}, {RUN_COLUMN} string").parquet(table)
    if run is not None:
        df = df.where(F.col(RUN_COLUMN) == run)
    return df.drop(RUN_COLUMN)


def file_sizes(spark: SparkSession, path: str) -> list[int]:
    """Sizes of the data files in one folder, or of the file at ``path``."""
    fs, jpath = _fs(spark, path)
    return [status.getLen() for status in fs.listStatus(jpath) if status.getPath().getName().endswith(".parquet")]


def written(df: DataFrame, path: str, schema: str) -> DataFrame:
    """Write ``df`` to a new folder and read it back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)


def days_of(listed: str) -> tuple[str, str, str]:
    """The folder of a listed path, the first day that it holds, and the first day that a later
    folder replaces. A path without days counts whole."""
    folder, _, days = listed.partition("?")
    first, _, end = days.partition("..")
    return folder, first, end


def replaced_from(paths: list[str], folder: str, day: str) -> list[str]:
    """The listing of a table whose rows from ``day`` on (an ISO date) now lie in ``folder``."""
    kept = []
    for path, (old, first, end) in zip(paths, map(days_of, paths)):
        if not first or first < day:
            kept.append(path if end and end <= day else f"{old}?{first}..{day}")
    return [*kept, f"{folder}?{day}.."]


MANIFESTS = "_tables"


class Overtaken(RuntimeError):
    """Another job has switched the tables since this one started."""


def write_once(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small file in full and then give it its name; False if that name is taken."""
    draft = f"{path.rpartition('/')[0]}/{run_id()}.draft"
    write_text(spark, draft, text)
    fs, source = _fs(spark, draft)
    target = _fs(spark, path)[1]
    return not fs.exists(target) and fs.rename(source, target)


def listed(spark: SparkSession, folder: str) -> list[str]:
    """Names of the finished ``.json`` files in a folder, without the ending, in order."""
    fs, jpath = _fs(spark, folder)
    found = [status.getPath().getName() for status in fs.listStatus(jpath)] if fs.exists(jpath) else []
    return sorted(name.removesuffix(".json") for name in found if name.endswith(".json"))


def read_listing(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The data folders of each table that a finished ``.json`` file lists."""
    return json.loads(read_text(spark, f"{path}.json"))


def last_switch(spark: SparkSession, folder: str) -> int:
    """How many times the tables of ``folder`` have been switched."""
    names = listed(spark, f"{folder}/{MANIFESTS}")
    return int(names[-1]) + 1 if names else 0


def tables_at(spark: SparkSession, folder: str, switch: int) -> dict[str, list[str]]:
    """The data folders of every table below ``folder`` after a number of switches."""
    return read_listing(spark, f"{folder}/{MANIFESTS}/{switch - 1:010d}") if switch else {}


def switch_tables(spark: SparkSession, folder: str, tables: dict[str, list[str]], after: int) -> None:
    """Make ``tables`` the current tables, all at once. ``after`` is the number of switches that
    the job started from; fails if there has been another one since."""
    if last_switch(spark, folder) != after or not write_once(
            spark, f"{folder}/{MANIFESTS}/{after:010d}.json", json.dumps(tables)):
        raise Overtaken(f"the tables in {folder} were switched by another job")
