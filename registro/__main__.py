"""Command line for the refresh jobs, for ``spark-submit -m registro`` style runs.

    python -m registro ingest <layout> <raw_root> [--database D] [--warehouse W]
    python -m registro refresh <raw_root> [--resume] [--warehouse W]
    python -m registro model <dm_empresa|dm_cnpj_por_cnae|report_...> [--rebuild] [--stage-database S] [--database D]
    python -m registro reports <stage_root> [--warehouse W]

Each command prints the row counts of the tables it wrote.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from registro.plans import refresh


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="registro")
    sub = parser.add_subparsers(dest="command", required=True)

    ingest = sub.add_parser("ingest", help="load one layout's raw files into its stage table")
    ingest.add_argument("layout")
    ingest.add_argument("raw_root")
    ingest.add_argument("--database", default=refresh.STAGE_DATABASE)
    ingest.add_argument("--warehouse")

    full = sub.add_parser("refresh", help="raw files to stage tables, wide table and bridge")
    full.add_argument("raw_root")
    full.add_argument("--resume", action="store_true")
    full.add_argument("--warehouse")

    model = sub.add_parser("model", help="bring one trusted table or report up to date with the stage tables in the catalog")
    model.add_argument("name")
    model.add_argument("--rebuild", action="store_true", help="build it even if its inputs have not changed")
    model.add_argument("--stage-database", default=refresh.STAGE_DATABASE)
    model.add_argument("--database", default=refresh.TRUSTED_DATABASE)
    model.add_argument("--warehouse")

    reports = sub.add_parser("reports", help="trusted layer and the six reports from a stage folder")
    reports.add_argument("stage_root")
    reports.add_argument("--warehouse")

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"registro {args.command}").getOrCreate()
    if args.command == "ingest":
        saved = refresh.ingest_layout(spark, args.raw_root, args.layout, args.database, args.warehouse)
        print(f"{args.layout}\t{saved.count()}")
    elif args.command == "refresh":
        refresh.snapshot_refresh(spark, args.raw_root, warehouse=args.warehouse, resume=args.resume).show(20, False)
    elif args.command == "model":
        saved = refresh.materialize(spark, args.name, args.stage_database, args.database, args.warehouse, rebuild=args.rebuild)
        print(f"{args.name}\t{saved.count()}")
    else:
        refresh.run_all_reports(spark, args.stage_root, warehouse=args.warehouse).show(20, False)


if __name__ == "__main__":
    main()
