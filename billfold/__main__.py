"""Command line: run the writing jobs on a folder of exports.

    python -m billfold clean INPUT OUTPUT [--run-id ID] [--format parquet|csv]
    python -m billfold consolidate INPUT OUTPUT [--run-id ID] [--format parquet|csv]
    python -m billfold unique-accounts INPUT OUTPUT [--run-id ID] [--format parquet|csv]
    python -m billfold remap INPUT OUTPUT [--run-id ID] [--format parquet|csv]
    python -m billfold compact PARTS_FOLDER OUTPUT_FOLDER

``spark-submit -m``-style launches work the same way; the session comes from
``SparkSession.builder.getOrCreate()`` with the recommended settings applied, so a
cluster's own configuration (master, memory, checkpoint folder) is kept.
"""

from __future__ import annotations

import argparse

from billfold.plans import jobs
from billfold.session import build_session
from billfold.sources import export_lines


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="billfold")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("clean", "consolidate", "unique-accounts", "remap"):
        p = sub.add_parser(name)
        p.add_argument("input")
        p.add_argument("output")
        p.add_argument("--run-id")
        p.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    p = sub.add_parser("compact")
    p.add_argument("parts")
    p.add_argument("output")
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"billfold-{args.command}")
    if args.command == "clean":
        jobs.clean_export(spark, args.input, args.output, args.run_id, args.format).show(truncate=False)
    elif args.command == "consolidate":
        jobs.consolidate_billing(spark, args.input, args.output, args.run_id, args.format).show(truncate=False)
    elif args.command == "unique-accounts":
        print(jobs.unique_accounts_job(spark, args.input, args.output, args.run_id, args.format))
    elif args.command == "remap":
        jobs.remap_facts_job(spark, args.input, args.output, args.run_id, args.format).show(truncate=False)
    else:
        export_lines.write_compacted(export_lines.read_lines(spark, args.parts), args.output)


if __name__ == "__main__":
    main()
