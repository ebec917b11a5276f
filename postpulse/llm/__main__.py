"""Run a corpus operator on a directory of tables and show or save its report."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from postpulse.llm import jobs
from postpulse.session import build_session

REPORTS = (
    jobs.toxicity_scores,
    jobs.url_verdicts,
    jobs.personal_data_spans,
    jobs.language_model_scores,
    jobs.exact_copies,
    jobs.simhash_classes,
    jobs.embedding_classes,
    jobs.source_mixture,
    jobs.balanced_shards,
    jobs.token_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the job."""
    parser = argparse.ArgumentParser("python -m postpulse.llm", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run Spark on this machine"
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in REPORTS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description, description=description
        )
        subparser.add_argument("--data", required=True, help="folder of Parquet tables")
        subparser.add_argument("--output", help="new folder for the report as Parquet")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)

    report = args.job(build_session(args.local), args.data)
    if args.output:
        report.write.parquet(args.output)
    else:
        report.show(truncate=60)


if __name__ == "__main__":
    main()
