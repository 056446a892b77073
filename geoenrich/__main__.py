"""Command line: run the jobs over a folder of Parquet tables.

    python -m geoenrich run-all --tables /data/tables --out /shared/runs/2026-07-01
    python -m geoenrich enrich  --tables /data/tables --out /shared/runs/2026-07-01
    python -m geoenrich resume  --tables /data/tables --out /shared/runs/2026-07-01
    python -m geoenrich report  --tables /data/tables --out /shared/runs/2026-07-01

    python -m geoenrich lookup  --tables /data/tables --out /shared/runs/2026-07-01 --service https://postcodes.example

    python -m geoenrich run-all --points /data/uploads --tables /data/tables --out /shared/runs/2026-07-01

``lookup`` asks a postcode service instead of the postcode list, with one request per point or, with
``--bulk``, for up to 100 points.  A stopped run goes on where it was and repeats no request.

``--tables`` holds ``coord_points``, ``postcode_ref`` and, when an earlier run left them,
``saved_chunks`` and ``result_store`` as ``<name>.parquet``.  ``--out`` receives the chunk
files, the results table, the error log and the reports; rerunning into the same
folder only does what is left.
"""

from __future__ import annotations

import argparse

from pyspark.errors import AnalysisException

from geoenrich.operators import remote
from geoenrich.operators.clean import clean_points
from geoenrich.plans import jobs, remote_jobs
from geoenrich.session import build_session
from geoenrich.sources.csv_io import NULL_TOKENS, read_aligned_csv
from geoenrich.sources.tables import read_table


#: Columns of uploaded coordinate files that the jobs use.
UPLOAD_SCHEMA = "lat double, lon double"


def _optional(spark, folder: str, name: str):
    """A table that may be absent, wherever Spark can read it from."""
    try:
        return read_table(spark, folder, name)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _look_up(spark, rows, paths: jobs.RunPaths, address: str, bulk: bool, saved, stored):
    if bulk:
        return remote_jobs.enrich_bulk(spark, clean_points(rows), paths, saved, stored, transport=remote.http_bulk_transport(address))
    return remote_jobs.enrich_service(spark, rows, paths, remote.http_transport(address), saved, stored)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="geoenrich", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=["enrich", "resume", "report", "run-all", "lookup"])
    parser.add_argument("--tables", required=True, help="folder of <table>.parquet inputs")
    parser.add_argument("--out", required=True, help="folder for this run's outputs")
    parser.add_argument("--points", help="folder of coordinate CSV files to enrich instead of coord_points")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--radius-m", type=float, default=100.0)
    parser.add_argument("--service", help="address of the postcode service, for lookup")
    parser.add_argument("--bulk", action="store_true", help="ask the service for up to 100 points at once")
    args = parser.parse_args(argv)
    if args.job == "lookup" and not args.service:
        parser.error("lookup needs --service")

    spark = build_session("geoenrich", master=args.master)
    paths = jobs.RunPaths.under(args.out)
    saved = _optional(spark, args.tables, "saved_chunks")
    stored = _optional(spark, args.tables, "result_store")
    if args.job == "report":
        result = jobs.reporting(spark, jobs.saved_rows(spark, paths, saved), paths)
    else:
        rows = (read_aligned_csv(spark, args.points, UPLOAD_SCHEMA, null_tokens=NULL_TOKENS) if args.points
                else read_table(spark, args.tables, "coord_points"))
        if args.job == "lookup":
            return _look_up(spark, rows, paths, args.service, args.bulk, saved, stored).show(20, truncate=False)
        gazetteer = read_table(spark, args.tables, "postcode_ref")
        run = {"enrich": jobs.enrich_nearest, "resume": jobs.resume, "run-all": jobs.run_all}[args.job]
        result = run(spark, rows, gazetteer, paths, saved, stored, radius_m=args.radius_m)
    result.show(20, truncate=False)


if __name__ == "__main__":
    main()
