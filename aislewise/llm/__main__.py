"""Run one corpus job on a folder of Parquet tables."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from aislewise.jobs import summary
from aislewise.llm import jobs
from aislewise.session import build_session
from aislewise.sources.sinks import publish_table

JOBS = {
    name: job
    for name, job in inspect.getmembers(jobs, inspect.isfunction)
    if job.__module__ == jobs.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    job_list = "\n".join(f"{name}: {summary(job)}" for name, job in JOBS.items())
    parser = argparse.ArgumentParser(
        "aislewise.llm",
        description=__doc__,
        epilog=job_list,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs listed below"
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder with documents.parquet and the other tables",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder in which to store a table named after the job",
    )
    args = parser.parse_args(argv)
    publish_table(
        JOBS[args.job](build_session(), args.data), args.output, args.job
    ).show()


if __name__ == "__main__":
    main()
