"""Run a corpus job over a dataset and write its result as Parquet."""

import argparse

from studydock.llm.jobs import JOBS
from studydock.session import get_session


def main(argv: list[str] | None = None) -> None:
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(prog="studydock.llm", description=__doc__)
    parser.add_argument(
        "name", choices=sorted(jobs), metavar="NAME", help="%(choices)s"
    )
    parser.add_argument(
        "dataset", help="a folder with one Parquet file or folder per table"
    )
    parser.add_argument("output", help="a new folder")
    args = parser.parse_args(argv)
    jobs[args.name](get_session(), args.dataset).write.parquet(args.output)


if __name__ == "__main__":
    main()
