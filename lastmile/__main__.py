"""Command line for the scheduled jobs and for reports.

    python -m lastmile refresh  --tables DIR --out DIR [--as-of YYYY-MM-DD] [--pattern mart_{date}]
    python -m lastmile backfill --tables DIR --out DIR
    python -m lastmile merge    --tables DIR --out DIR [--cutoff YYYY-MM-DD]
    python -m lastmile ingest   --out DIR (--tables DIR | --csv DIR)
    python -m lastmile export   --tables DIR --out DIR [--published DIR] [--uploads DIR]
    python -m lastmile report   --tables DIR --out DIR [--published DIR] [--uploads DIR]
                                [--seller S] [--city C] [--start YYYYMMDD] [--end YYYYMMDD] [--search REGEX]

refresh, backfill and merge write to the same published folder, each run to a new folder inside it, and so do exports
and reports to theirs; the job prints the folder it wrote. Reports and exports read the mart from the published
folder, with the uploads ingested since. --as-of defaults to today in UTC, --cutoff to the day before. spark-submit
works the same way; the cluster must name a shared folder in spark.checkpoint.dir.
"""

from __future__ import annotations

import argparse
import dataclasses
import datetime as dt

from lastmile.operators.clean import clean_mart
from lastmile.plans import publish_jobs, report_jobs, upload_jobs
from lastmile.schema import DEFAULT_PARAMS
from lastmile.session import build_session
from lastmile.sources import storage
from lastmile.sources.tables import read_table
from lastmile.sources.uploads import read_upload_files


def main(argv=None) -> None:
    today = dt.datetime.now(dt.timezone.utc).date()
    parser = argparse.ArgumentParser(prog="lastmile")
    parser.add_argument("job", choices=["refresh", "backfill", "merge", "ingest", "export", "report"])
    parser.add_argument("--tables", help="folder holding the landing tables")
    parser.add_argument("--out", required=True, help="output folder")
    parser.add_argument("--csv", help="folder of uploaded CSV files (ingest)")
    parser.add_argument("--published", help="folder that refresh and merge publish to")
    parser.add_argument("--uploads", help="folder that ingest appends to")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, default=today)
    parser.add_argument("--cutoff", type=dt.date.fromisoformat, default=today - dt.timedelta(days=1))
    parser.add_argument("--pattern", default="mart_{date}")
    parser.add_argument("--seller")
    parser.add_argument("--city")
    parser.add_argument("--start", type=int)
    parser.add_argument("--end", type=int)
    parser.add_argument("--search", help="regular expression on the city name")
    args = parser.parse_args(argv)
    if not args.tables and not (args.job == "ingest" and args.csv):
        parser.error("--tables is required")
    spark = build_session(app=f"lastmile-{args.job}")
    params = dataclasses.replace(DEFAULT_PARAMS, as_of=args.as_of)
    if args.job == "refresh":
        print(publish_jobs.refresh_mart(spark, args.tables, args.out, params, args.pattern))
    elif args.job == "backfill":
        print(publish_jobs.backfill_mart(spark, args.tables, args.out, params))
    elif args.job == "merge":
        print(publish_jobs.incremental_merge(spark, args.tables, args.out, args.cutoff, params))
    elif args.job == "ingest":
        if args.csv:
            files, lines = read_upload_files(spark, args.csv)
        else:
            files, lines = read_table(spark, args.tables, "upload_files"), read_table(spark, args.tables, "upload_lines")
        upload_jobs.ingest_uploads(files, lines, args.out)
    else:
        clean = clean_mart(upload_jobs.stored_mart(spark, args.tables, args.published, args.uploads))
        if args.job == "export":
            print(publish_jobs.export_seller_reports(clean, args.out))
        else:
            report = report_jobs.drill_down(clean, args.seller, args.city, args.start, args.end, args.search)
            print(storage.export_csv(report, args.out))


if __name__ == "__main__":
    main()
