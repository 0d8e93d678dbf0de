"""Command line: ``python -m touchline run JOB --data DIR --out DIR [--format csv|parquet|json]``."""

from __future__ import annotations

import argparse

from touchline.plans import JOBS, published
from touchline.sources import sinks

# Jobs whose output is exchanged as a header CSV or as one JSON document per row.
CSV_JOBS = {"ranked_feature_table", "recency_weights", "combine_result_sources", "rated_feature_table",
            "symmetric_feature_table", "identity_feature_table"}
JSON_JOBS = {"export_ticket_history_json"}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="touchline")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--data", required=True, help="folder with the input Parquet tables")
    run.add_argument("--out", required=True, help="output folder")
    run.add_argument("--format", choices=["csv", "parquet", "json"])
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            print(name)
        return
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"touchline-{args.job}").getOrCreate()
    df = getattr(published, args.job, JOBS[args.job])(spark, args.data)  # with the tables that a run leaves for others
    fmt = args.format or ("csv" if args.job in CSV_JOBS else "json" if args.job in JSON_JOBS else "parquet")
    if fmt == "csv":
        sinks.write_csv(df, args.out)
    elif fmt == "json":
        sinks.write_json_documents(df, args.out)
    else:
        sinks.write_parquet(df, args.out)


if __name__ == "__main__":
    main()
