"""Run a corpus job and write its full result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from transitloom.llm import queries
from transitloom.session import build_session, local_settings


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    jobs = {
        name: job
        for name, job in inspect.getmembers(queries, inspect.isfunction)
        if [*inspect.signature(job).parameters][:2] == ["spark", "source"]
    }
    parser = argparse.ArgumentParser(prog="transitloom.llm", description=__doc__)
    parser.add_argument(
        "--cores", type=int, help="run on this machine, with settings to suit"
    )
    parser.add_argument("job", choices=jobs)
    parser.add_argument("source", help="the corpus folder")
    parser.add_argument("output", help="a folder that doesn't exist yet")
    arguments = parser.parse_args(argv)
    spark = build_session(local_settings(arguments.cores) if arguments.cores else None)
    jobs[arguments.job](spark, arguments.source).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
