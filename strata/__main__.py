"""Command line: list queries, run one, or run the nightly chain.

  python -m strata list
  python -m strata run NAME --tables DIR [--output DIR] [--show N]
  python -m strata nightly --tables DIR --warehouse DIR --run-id ID

``--tables`` names the folder holding one ``<table>.parquet`` per staged
table and landed feed. ``run`` writes the result as Parquet to ``--output``
(a folder that must not exist yet) or prints the first rows. ``nightly``
appends today's changes to the staged histories, rebuilds the detail tables
from the result and refreshes the marts from those detail tables, all under
``--warehouse`` and named by ``--run-id`` so a rerun or restart writes
nothing twice. The session's ``spark.checkpoint.dir`` must name a shared
folder for the iterative and streaming queries.
"""

from __future__ import annotations

import argparse
import sys

from strata import catalog
from strata.plans import jobs
from strata.session import build_session


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m strata", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list query names")
    run = sub.add_parser("run", help="run one query")
    run.add_argument("name")
    run.add_argument("--tables", required=True)
    run.add_argument("--output")
    run.add_argument("--show", type=int, default=20)
    nightly = sub.add_parser("nightly", help="staging loads, detail rebuild and marts")
    nightly.add_argument("--tables", required=True)
    nightly.add_argument("--warehouse", required=True)
    nightly.add_argument("--run-id", required=True)
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.command == "list":
        print("\n".join(catalog.QUERY_NAMES))
        return 0
    spark = build_session("strata")
    if args.command == "run":
        df = catalog.queries()[args.name](spark, args.tables)
        if args.output:
            df.write.mode("errorifexists").parquet(args.output)
        else:
            df.show(args.show, truncate=60)
        return 0
    jobs.run_nightly(spark, args.tables, args.warehouse, args.run_id).show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
