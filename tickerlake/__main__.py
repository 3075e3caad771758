"""Command line: run one job over a tables folder and write or show its result.

    python -m tickerlake                                  # list the jobs
    python -m tickerlake company_panel /data/tables --out /data/out/panel
    python -m tickerlake csv_export /data/tables --show 20

Runs in the active Spark environment (``spark-submit`` or a local master);
``--out`` writes Parquet (or CSV with ``--format csv``) and refuses to replace
an existing folder.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tickerlake import jobs


def job_names() -> list[str]:
    return sorted(
        n for n, f in vars(jobs).items()
        if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not n.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="python -m tickerlake", description=__doc__,
                                 formatter_class=argparse.RawDescriptionHelpFormatter)
    ap.add_argument("job", nargs="?", help="job name")
    ap.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet inputs")
    ap.add_argument("--out", help="output folder")
    ap.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    ap.add_argument("--show", type=int, default=0, help="print this many rows")
    args = ap.parse_args(argv)
    if not args.job:
        for n in job_names():
            doc = (inspect.getdoc(getattr(jobs, n)) or "").splitlines()
            print(f"{n:36s} {doc[0] if doc else ''}")
        return
    if args.job not in job_names() or not args.tables_dir:
        ap.error("give a job name from the list and a tables folder")
    spark = SparkSession.builder.appName(f"tickerlake-{args.job}").getOrCreate()
    df = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.out:
        if args.format == "csv":
            from tickerlake.sources.lake import export_csv

            export_csv(df, args.out, single_file=False)
        else:
            df.write.mode("errorifexists").parquet(args.out)
    if args.show:
        df.show(args.show, truncate=False)
    if not args.out and not args.show:
        df.write.format("noop").mode("overwrite").save()


if __name__ == "__main__":
    main()
