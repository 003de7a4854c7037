"""Run one corpus job on the tables in a directory and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from tablerefinery.llm.jobs import JOBS
from tablerefinery.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the job."""
    jobs_help = "\n".join(f"{name}: {job.__doc__}" for name, job in JOBS.items())
    parser = argparse.ArgumentParser(
        "tablerefinery.llm",
        description=__doc__,
        epilog=jobs_help,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument(
        "--tables",
        required=True,
        help="folder of documents, labels, embeddings and benchmark",
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not supply one"
    )
    options = parser.parse_args(argv)
    JOBS[options.job](build_session(options.master), options.tables).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
