"""Command line: run one job over a folder of source tables and publish or show its result.

    python -m cliniflow list
    python -m cliniflow run subject_status --tables /data/raw --out /data/published/subject_status
    python -m cliniflow run slide_rescan_history --tables /data/raw --show 20
    python -m cliniflow inventory --tables /data/raw --state /data/state/slide_inventory
"""

from __future__ import annotations

import argparse
import importlib
import pkgutil

import cliniflow.plans as plans
from cliniflow.session import build_session
from cliniflow.sources.sinks import write_csv, write_table


def available_jobs() -> dict:
    """Every ``<name>_job(spark, tables_root)`` entry point of the plan packages, by name."""
    jobs = {}
    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"cliniflow.plans.{info.name}")
        for attr in dir(module):
            if attr.endswith("_job") and callable(getattr(module, attr)):
                jobs[attr[: -len("_job")]] = getattr(module, attr)
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cliniflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--out", help="publish the result as Parquet at this new folder")
    run.add_argument("--csv", help="publish the result as headered CSV files at this new folder")
    run.add_argument("--order-by", nargs="+", default=[], help="sort the CSV files by these columns")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master", help="Spark master, e.g. local[*]; default: from the launcher")
    inv = sub.add_parser("inventory", help="run the incremental slide inventory once")
    inv.add_argument("--tables", required=True,
                     help="folder with scanned_slides, share_files and inventory_sheet")
    inv.add_argument("--state", required=True, help="versioned state table folder")
    inv.add_argument("--share", help="crawl the slide share mounted here instead of reading share_files")
    inv.add_argument("--master", help="Spark master; default: from the launcher")
    args = parser.parse_args(argv)

    if args.command == "inventory":
        from cliniflow.plans import slides
        from cliniflow.sources.tables import read_table, table_path
        spark = build_session("cliniflow-inventory", master=args.master)
        sheet = slides.read_inventory_sheet(spark, table_path(args.tables, "inventory_sheet"))
        listing, share_root = read_table(spark, args.tables, "share_files"), slides.SLIDE_SHARE_ROOT
        if args.share:
            share_root = args.share.rstrip("/") + "/"
            listing = slides.crawl_slide_share(spark, args.share)
        version = slides.run_slide_inventory(
            read_table(spark, args.tables, "scanned_slides"), listing,
            slides.inventory_table(spark, args.state), initial_prior=slides.inventory_state_load(sheet),
            share_root=share_root)
        print("no change" if version is None else f"committed version {version}")
        return

    jobs = available_jobs()
    if args.command == "list":
        print("\n".join(sorted(jobs)))
        return
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'python -m cliniflow list'")
    spark = build_session(f"cliniflow-{args.job}", master=args.master)
    df = jobs[args.job](spark, args.tables)
    if args.out:
        write_table(df, args.out)
    if args.csv:
        write_csv(df, args.csv, args.order_by)
    if args.show or not (args.out or args.csv):
        df.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
