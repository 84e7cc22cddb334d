"""Command line: run detection jobs on a Spark cluster.

    spark-submit --py-files surgewatch.zip surgewatch/__main__.py detect --log <parquet log> --out <run folder>
    python -m surgewatch detect --log <parquet log> --out <run folder> [--min-users N ...]
    python -m surgewatch load-lines --lines <parquet lines table> --out <target folder>
    python -m surgewatch scan-matrices --tables <tables folder> [--out <folder>]
    python -m surgewatch run <job name> --tables <tables folder> --out <parquet folder>

`detect` resumes a run folder that already holds finished stages unless
`--fresh` is given, which first moves the old folder aside as a backup.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from surgewatch.params import DetectionParams


def _params(args) -> DetectionParams:
    p = DetectionParams()
    changes = {}
    for name in ("cutoff", "epsilon", "min_kld", "min_users", "min_focusness", "min_variance", "min_dim"):
        value = getattr(args, name)
        if value is not None:
            changes[name] = value
    return p.with_(**changes)


def _jobs():
    from surgewatch.plans import detection_jobs, line_jobs, matrix_jobs, model_jobs, shift_jobs, sketch_jobs, stream_jobs

    jobs = {}
    for module in (shift_jobs, detection_jobs, matrix_jobs, line_jobs, sketch_jobs, stream_jobs, model_jobs):
        for name in dir(module):
            fn = getattr(module, name)
            code = getattr(fn, "__code__", None)
            if callable(fn) and code is not None and fn.__module__ == module.__name__ and not name.startswith("_"):
                returns = getattr(fn, "__annotations__", {}).get("return")
                if code.co_varnames[:2] == ("spark", "tables_dir") and returns in ("DataFrame", DataFrame):
                    jobs[name] = fn
    return jobs


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="surgewatch", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)

    det = sub.add_parser("detect", help="run or resume detection over a structured log")
    det.add_argument("--log", required=True, help="Parquet search log (both folders, with a source column)")
    det.add_argument("--out", required=True, help="run folder for the stage outputs")
    det.add_argument("--fresh", action="store_true", help="move an existing run folder aside and start over")
    for name, kind in (("cutoff", float), ("epsilon", float), ("min-kld", float), ("min-users", int),
                       ("min-focusness", float), ("min-variance", float), ("min-dim", int)):
        det.add_argument(f"--{name}", type=kind, dest=name.replace("-", "_"))

    load = sub.add_parser("load-lines", help="load raw JSON request lines, quarantining bad ones")
    load.add_argument("--lines", required=True, help="Parquet table line_id, source, file, line")
    load.add_argument("--out", required=True, help="target folder (loads are committed atomically)")

    scan = sub.add_parser("scan-matrices", help="spectral scan of packed group matrices")
    scan.add_argument("--tables", required=True, help="folder holding group_matrices.parquet")
    scan.add_argument("--out", help="output folder")

    run = sub.add_parser("run", help="run a named job over a tables folder and save its result")
    run.add_argument("job", help="job name, e.g. click_histogram or correlated_group_report")
    run.add_argument("--tables", required=True)
    run.add_argument("--out", required=True, help="Parquet folder for the result")

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"surgewatch-{args.command}").getOrCreate()

    if args.command == "detect":
        from surgewatch.plans.detection import run_detection

        out = run_detection(spark, spark.read.parquet(args.log), args.out, _params(args), resume=not args.fresh)
        print(f"flagged rows: {out['flagged'].count()}")
    elif args.command == "load-lines":
        from surgewatch.plans.line_jobs import load_lines_into

        fields = load_lines_into(spark, spark.read.parquet(args.lines), args.out)
        for row in fields.groupBy("status").count().orderBy("status").collect():
            print(f"{row['status']}: {row['count']}")
    elif args.command == "scan-matrices":
        from surgewatch.plans.matrix_jobs import spectral_group_scan

        print(f"correlated groups: {spectral_group_scan(spark, args.tables, out_dir=args.out).count()}")
    else:
        jobs = _jobs()
        if args.job not in jobs:
            parser.error(f"unknown job {args.job}; known: {', '.join(sorted(jobs))}")
        jobs[args.job](spark, args.tables).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
