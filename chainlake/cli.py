"""Command-line interface for listing and running jobs."""

import argparse
import inspect
import logging
import signal
from collections.abc import Sequence

from chainlake.jobs import Jobs, find_jobs
from chainlake.session import session_builder
from chainlake.sources.node import Nodes
from chainlake.streaming.runner import (
    DEFAULT_DEADLINE_SECONDS,
    DEFAULT_POLL_SECONDS,
    Polling,
)

_CHAIN_SETTINGS = ("start_block", "ingestion_depth", "safe_depth")


def build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="chainlake", description="Run a job over a folder of tables with Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.set_defaults(job=job, store=None, node=None, follow=False)
        command.add_argument("data_dir", help="the folder of the input tables")
        command.add_argument(
            "--output",
            help="a new folder for the result; without it, the first rows are shown",
        )
        parameters = inspect.signature(job).parameters
        if "store_dir" in parameters:
            command.add_argument(
                "--store",
                required=True,
                help="the folder of the store, new or from an earlier run",
            )
        if "nodes" in parameters:
            command.add_argument(
                "--node",
                action="append",
                required=True,
                type=_chain_and_url,
                metavar="CHAIN_ID=URL",
            )
            command.add_argument(
                "--connections",
                type=int,
                default=Nodes.connections,
                help="calls under way at once",
            )
        if "polling" in parameters:
            command.add_argument(
                "--follow",
                action="store_true",
                help="keep going until SIGINT or SIGTERM",
            )
            command.add_argument(
                "--poll-seconds",
                type=float,
                default=DEFAULT_POLL_SECONDS,
                help="at least 1",
            )
            command.add_argument(
                "--deadline-seconds",
                type=float,
                default=DEFAULT_DEADLINE_SECONDS,
                help="for the first try of a batch",
            )
        if "defaults" in parameters:
            for setting in _CHAIN_SETTINGS:
                command.add_argument(
                    f"--{setting.replace('_', '-')}",
                    type=int,
                    help="for chains that leave it unset",
                )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    args = build_parser(jobs or find_jobs()).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("chainlake").setLevel(logging.INFO)
    spark = session_builder(f"chainlake {args.job.__name__}").getOrCreate()

    job_kwargs = {"store_dir": args.store} if args.store else {}
    if args.node:
        job_kwargs["nodes"] = Nodes(dict(args.node), args.connections)
    if defaults := {
        name: value
        for name in _CHAIN_SETTINGS
        if (value := getattr(args, name, None)) is not None
    }:
        job_kwargs["defaults"] = defaults
    if args.follow:
        polling = job_kwargs["polling"] = Polling(
            args.poll_seconds, deadline_seconds=args.deadline_seconds
        )
        for signum in (signal.SIGINT, signal.SIGTERM):
            signal.signal(signum, lambda *_: polling.stop.set())
    result_df = args.job(spark, args.data_dir, **job_kwargs)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def _chain_and_url(text: str) -> tuple[int, str]:
    chain_id, url = text.split("=", 1)
    return int(chain_id), url
