"""Command line: run a numbered report, any job, or SQL over an archive folder.

    python -m mailscope report <code-or-name> <folder> [--out PATH] [--show N]
    python -m mailscope job <job-name> <folder> [--out PATH] [--show N]
    python -m mailscope sql "<statement>" <folder> [--out PATH] [--show N]
"""

from __future__ import annotations

import argparse
import sys

from mailscope.plans import catalog, jobs
from mailscope.session import build_session
from mailscope.sources.views import adhoc_sql, register_views


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="mailscope", description=__doc__.splitlines()[0])
    parser.add_argument("command", choices=["report", "job", "sql"])
    parser.add_argument("target", help="report code or name, job name, or SQL text")
    parser.add_argument("folder", help="archive folder holding the Parquet tables")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--show", type=int, default=250, help="rows to show (default 250)")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    spark = build_session("mailscope-cli", master=args.master)
    if args.command == "report":
        df = catalog.run_report(args.target, jobs.messages(spark, args.folder))
    elif args.command == "job":
        job = getattr(jobs, args.target, None)
        if job is None or args.target.startswith("_"):
            parser.error(f"unknown job {args.target!r}")
        df = job(spark, args.folder)
    else:
        register_views(spark, jobs.messages(spark, args.folder))
        df = adhoc_sql(spark, args.target)
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
