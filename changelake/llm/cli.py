"""Run a corpus job over a folder of input tables and write its result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from changelake.llm import queries
from changelake.session import build_session

# Maps each job to its additional directory options and their help text.
JOBS = {
    queries.warc_round_trip: {"archive_dir": "keep the archives in this folder"},
    queries.page_texts: {},
    queries.url_verdicts: {},
    queries.toxicity_scores: {},
    queries.quality_scores: {},
    queries.near_duplicate_classes: {},
    queries.benchmark_contamination: {},
    queries.secret_spans: {},
    queries.nearest_embeddings: {},
    queries.token_digests: {
        "tokenizer_dir": "the folder of the rank file, by default $TOKENIZER_DIR"
    },
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="changelake.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job, dir_options in JOBS.items():
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("%", "%%")
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data", required=True, help="the folder of <table>.parquet inputs"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        for name, help_text in dir_options.items():
            subparser.add_argument(f"--{name.replace('_', '-')}", help=help_text)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    job_kwargs = {name: getattr(args, name) for name in JOBS[args.job]}
    args.job(
        spark or build_session(args.master), args.data, **job_kwargs
    ).write.parquet(args.output)
