"""Run one job from the command line.

    spark-submit --py-files ledgerlake.zip ledgerlake/__main__.py JOB SOURCE_DIR [--out PATH] [--format FMT]
    python -m ledgerlake --list

``JOB`` is any job of :mod:`ledgerlake.plans` taking ``(spark, source_dir)``, for
example ``category_spend_report`` or ``change_export_stream``.  Without ``--out``
the result is shown; with it the result is written there (overwriting).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ledgerlake.plans import audits, documents, keyed, lake, processing, reports, streams, training

PLAN_MODULES = [reports, keyed, documents, processing, training, streams, audits, lake]


def jobs() -> dict:
    """Every public ``(spark, source_dir)`` job of the plan modules, by name."""
    found = {}
    for module in PLAN_MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "source_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerlake", description="Run one ledgerlake job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("source_dir", nargs="?", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", help="output format for --out (default parquet)")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    available = jobs()
    if args.list:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.source_dir:
        parser.error("give a job from --list and a source folder")

    from ledgerlake.session import build_session

    spark = build_session(app_name=f"ledgerlake-{args.job}")
    result = available[args.job](spark, args.source_dir)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
