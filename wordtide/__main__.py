"""Run a batch job from the command line and save its result as Parquet.

    python -m wordtide top_tags /data/tables /out/top_tags --master local[8]
    python -m wordtide --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from wordtide.plans import approx, lines, models, trends, walks
from wordtide.session import build_session

MODULES = (trends, models, walks, lines, approx)


def jobs() -> dict:
    """Every batch job taking (spark, folder of tables), by name."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                required = [p.name for p in inspect.signature(fn).parameters.values()
                            if p.default is inspect.Parameter.empty]
                if required == ["spark", "data_dir"]:
                    found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="wordtide", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables", nargs="?", help="folder holding the input tables")
    parser.add_argument("out", nargs="?", help="folder to write the result to (Parquet)")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(registry))
        return 0
    if args.job not in registry or not args.tables or not args.out:
        parser.error("give a known job, the tables folder and an output folder")
    spark = build_session(args.master)
    registry[args.job](spark, args.tables).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
