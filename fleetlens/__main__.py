"""Run one job over a folder of tables: ``python -m fleetlens <job> <folder> [--out PATH]``.

``python -m fleetlens --list`` names the jobs. Without ``--out`` the first rows
are shown; with it the result is written as Parquet (the path must not exist).
"""

from __future__ import annotations

import argparse
import importlib

MODULES = ["fleetlens.plans.traces", "fleetlens.plans.events", "fleetlens.plans.activity",
           "fleetlens.plans.backups", "fleetlens.plans.catalog", "fleetlens.plans.counters",
           "fleetlens.plans.health", "fleetlens.plans.security", "fleetlens.plans.people",
           "fleetlens.sources.ingest", "fleetlens.streaming.runs"]


def jobs() -> dict:
    found = {}
    for name in MODULES:
        module = importlib.import_module(name)
        for attr in dir(module):
            if attr.startswith("run_"):
                found[attr[4:]] = getattr(module, attr)
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="fleetlens")
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    from fleetlens.session import build_session
    spark = build_session(f"fleetlens-{args.job}")
    df = available[args.job](spark, args.folder)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.rows, truncate=80)


if __name__ == "__main__":
    main()
