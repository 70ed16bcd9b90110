"""Spreadsheet-friendly CSV export of the item catalog.

Comma-separated, with a header, UTF-8 with a byte-order mark (written as the
first character of the first column name, since Spark has no 'utf-8-sig'
encoding), quotes doubled inside quoted fields, empty strings written as empty
and no white space trimmed. Each collector run writes under its own stamp;
a run that exported nothing writes no file. One job writes all runs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import hadoop_fs, remove_own_dir

BOM = "﻿"


def _csv_writer(df: DataFrame, first: str):
    """A writer of ``df`` as CSV, with the byte-order mark before its column ``first``."""
    return (df.withColumnRenamed(first, BOM + first).write.mode("overwrite")
            .option("header", True).option("sep", ",").option("encoding", "UTF-8")
            .option("quote", '"').option("escape", '"').option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as CSV under ``path`` (a folder of part files, or one part
    file when ``single_file``)."""
    _csv_writer(df.coalesce(1) if single_file else df, df.columns[0]).csv(path)


def export_run(df: DataFrame, out_root: str, stamp: str, single_file: bool = True) -> str | None:
    """Write one run's export to ``<out_root>/<stamp>_output``; None when empty."""
    if df.isEmpty():
        return None
    path = f"{out_root.rstrip('/')}/{stamp}_output"
    export_csv(df, path, single_file)
    return path


def export_runs(df: DataFrame, out_root: str, run: str = "run_stamp") -> list[str]:
    """Write the export of every run in ``df`` to ``<out_root>/<run>_output`` and
    return these folders. A run has one file, or a few where it is large.

    All runs are written together, each under its stamp in hexadecimal, which any
    folder can be named, and then moved to their places. Only a run that was exported
    before is written by itself, over its old files.
    """
    spark = df.sparkSession
    fields = [c for c in df.columns if c != run]
    out_root = out_root.rstrip("/")
    staged = f"{out_root}/_runs-{uuid.uuid4().hex}"  # a move stays within one file system
    named = df.where(F.col(run).isNotNull()).withColumn("_run", F.hex(F.encode(run, "UTF-8"))).drop(run)
    # by ranges: a run is mostly in one task, and a large one in several
    _csv_writer(named.repartitionByRange("_run", f"`{fields[0]}`"), fields[0]).partitionBy("_run").csv(staged)
    fs, source = hadoop_fs(spark, staged)
    paths = []
    for folder in fs.listStatus(source):
        name = folder.getPath().getName()
        if not name.startswith("_run="):
            continue
        stamp = bytes.fromhex(name.removeprefix("_run=")).decode()
        path = f"{out_root}/{stamp}_output"
        _, target = hadoop_fs(spark, path)
        if fs.exists(target):
            export_csv(df.where(F.col(run) == stamp).drop(run), path)
        elif not fs.rename(folder.getPath(), target):
            raise OSError(f"cannot move the export of run {stamp} to {path}")
        paths.append(path)
    remove_own_dir(spark, staged)
    return sorted(paths)
