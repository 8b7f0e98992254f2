"""Command-line entry for the jobs: ``python -m meadowlark <job> ...`` or ``spark-submit`` of this module.

Every job takes its input and output locations as arguments; tables, checkpoints and staging files go
under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from meadowlark.plans import diamonds, employees, extracts, landing, retail, sales, sensors
from meadowlark.sources.tables import read_input
from meadowlark.sources.topics import read_topic, read_topic_dump
from meadowlark.workspace import named_workspace
from meadowlark.workspace import new_workspace as fresh_workspace


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="meadowlark", description=__doc__)
    parser.add_argument("--workspace", default=None,
                        help="name of a stable workspace whose tables and checkpoints persist across runs "
                             "(default: a fresh workspace per run)")
    jobs = parser.add_subparsers(dest="job", required=True)

    p = jobs.add_parser("sales-report", help="total sales per product and vendor, written as CSV")
    p.add_argument("--sales", required=True)
    p.add_argument("--vendors", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--via-tables", action="store_true", help="load both inputs into tables first")

    p = jobs.add_parser("curate-employees", help="replay every staff load into the curated table")
    p.add_argument("--tables", required=True, help="folder holding staff_loads.parquet")
    p.add_argument("--upto", type=int, default=None)

    p = jobs.add_parser("retail-pipeline", help="bronze, silver and gold retail tables from landed files")
    p.add_argument("--customers", required=True, help="folder of customer CSV files")
    p.add_argument("--orders", required=True, help="folder of order JSON files")

    p = jobs.add_parser("sensor-ingest", help="land sensor readings from a topic into a typed table")
    source = p.add_mutually_exclusive_group(required=True)
    source.add_argument("--topic-dump", help="folder of topic records")
    source.add_argument("--kafka", nargs=2, metavar=("SERVERS", "TOPIC"))

    p = jobs.add_parser("landing-stream", help="ingest landed CSV files once and archive them")
    p.add_argument("--landing", required=True)
    p.add_argument("--archive", required=True)

    p = jobs.add_parser("reconcile-extracts", help="split a new extract into matched and unmatched rows")
    p.add_argument("--base", required=True)
    p.add_argument("--new", required=True)

    p = jobs.add_parser("merge-diamonds", help="convert the stone CSV to a table and merge a change set")
    p.add_argument("--stones", required=True)
    p.add_argument("--changes", required=True, help="folder holding diamond_changes.parquet")
    p.add_argument("--table-path", required=True)
    return parser


def run(spark: SparkSession, argv: Sequence[str]):
    """Run one job and return its resulting DataFrame."""
    args = _parser().parse_args(list(argv))

    def new_workspace(spark: SparkSession, label: str):
        return named_workspace(spark, args.workspace) if args.workspace else fresh_workspace(spark, label)

    if args.job == "sales-report":
        if args.via_tables:
            ws = new_workspace(spark, "sales_report_tables")
            return sales.sales_report_tables_job(spark, args.sales, args.vendors, args.out, ws.database)
        return sales.sales_report_job(spark, args.sales, args.vendors, args.out)
    if args.job == "curate-employees":
        curation = employees.EmployeeCuration(spark, new_workspace(spark, "curate_employees"))
        return curation.replay(employees.staff_loads(spark, args.tables), upto=args.upto)
    if args.job == "retail-pipeline":
        pipeline = retail.RetailPipeline(spark, new_workspace(spark, "retail"))
        pipeline.run(args.customers, args.orders)
        return pipeline.silver_rows()
    if args.job == "sensor-ingest":
        ws = new_workspace(spark, "sensor_ingest")
        records = read_topic_dump(spark, args.topic_dump) if args.topic_dump else read_topic(spark, *args.kafka)
        return sensors.ingest_readings(spark, records, ws.table("sensor_data_stream"), ws.path("checkpoint"))
    if args.job == "landing-stream":
        ws = new_workspace(spark, "landing_stream")
        return landing.landing_stream(spark, args.landing, args.archive, ws.table("landed_rows"), ws.path("checkpoint"))
    if args.job == "reconcile-extracts":
        ws = new_workspace(spark, "reconcile")
        return extracts.reconcile_job(spark, args.base, args.new, ws.database)
    if args.job == "merge-diamonds":
        ws = new_workspace(spark, "diamonds_merge")
        changes = read_input(spark, args.changes, "diamond_changes")
        return diamonds.convert_and_merge_job(spark, args.stones, changes, args.table_path, ws.path("staging"))
    raise ValueError(args.job)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line in a session from the environment and show its result."""
    import sys

    argv = sys.argv[1:] if argv is None else list(argv)
    _parser().parse_args(argv)  # usage errors and --help end here, before a session starts
    spark = SparkSession.builder.appName("meadowlark").getOrCreate()
    result = run(spark, argv)
    if result is not None:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
