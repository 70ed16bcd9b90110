"""Command line: run one job over a table folder.

    python -m marketlens top_sellers_monthly /data/marketplace --param year=2021 --show 20
    python -m marketlens integrity_report /data/marketplace --out /data/reports/integrity

Keyword parameters are passed as ``--param name=value`` (numbers are parsed,
everything else stays text). ``--out`` writes the result as Parquet,
otherwise ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from marketlens.plans import approx, catalog, hierarchy, history, indicators, load, members, quality, sales
from marketlens.session import build_session
from marketlens.streaming import jobs as streams

_MODULES = [sales, history, catalog, indicators, quality, hierarchy, approx, members, load, streams]


def jobs() -> dict:
    """Every public job: functions of (spark, root, ...) that return a DataFrame."""
    found = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            signature = inspect.signature(fn)
            returns = signature.return_annotation
            if list(signature.parameters)[:2] == ["spark", "root"] and returns in ("DataFrame", DataFrame):
                found[name] = fn
    return found


def _value(text: str):
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    registry = jobs()
    parser = argparse.ArgumentParser(prog="marketlens", description="Run one marketplace job.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("root", help="folder holding <table>.parquet for each table")
    parser.add_argument("--param", action="append", default=[], help="name=value keyword parameter")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    kwargs = dict(p.split("=", 1) for p in args.param)
    spark = build_session(args.master)
    df = registry[args.job](spark, args.root, **{k: _value(v) for k, v in kwargs.items()})
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
