"""Command line: list the jobs, or run one and write its result as Parquet.

    python -m streamwright list
    python -m streamwright run purchases_sliding_day --tables /data/landing --out /data/out/purchases

``--out`` must not exist yet; nothing is overwritten. Streaming jobs keep their
checkpoints under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from . import plans
from .plans import cars, events, landed, people, players, posts, socket_text, topics

_MODULES = [cars, people, landed, socket_text, events, topics, players, posts]
_HELPERS = {"table", "stream"}


def jobs() -> dict:
    """Every public job function ``(spark, folder, ...) -> DataFrame`` of the plan modules."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or name in _HELPERS or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m streamwright", description=plans.__doc__)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding the input tables")
    run.add_argument("--out", required=True, help="new folder for the result (Parquet)")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[*]; default: the launcher's")
    args = parser.parse_args(argv)

    table = jobs()
    if args.command == "list":
        for name in sorted(table):
            doc = (table[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in table:
        print(f"unknown job {args.job!r}; see 'list'", file=sys.stderr)
        return 2
    from .session import build_session
    spark = build_session(master=args.master)
    table[args.job](spark, args.tables).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
