"""Run a job from the command line. Options are derived from the job function's signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from itertools import chain

from trackloom.jobs import TOPICS
from trackloom.session import build_session

Topics = Mapping[str, Sequence[Callable]]

_JOB_OPTIONS = {
    "data_dir": {"help": "folder of the input tables"},
    "out_dir": {
        "help": "workspace for state and output; without one, nothing outlasts the run"
    },
    "titles_dir": {"help": "a keyed title file, or a folder of them"},
    "features_dir": {"help": "a keyed feature file, or a folder of them"},
    "run_date": {
        "help": "the day to run, as yyyy-MM-dd or yyyyMMdd",
        "type": date.fromisoformat,
    },
    "run_id": {
        "help": "name of the run; the same name resumes it, a new one starts over"
    },
    "every": {
        "help": "keep running, and look for new files at an interval such as '5 minutes'"
    },
    "table": {"help": "name of the published table"},
    "infer_schema": {
        "help": "infer the schema of the feature records",
        "action": "store_true",
    },
}


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return a job's CLI parameters, excluding the Spark session and keyword-only ones meant for Python callers."""
    _, *parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is not parameter.KEYWORD_ONLY
    ]


def _format_job_overview(topics: Topics) -> str:
    return "\n\n".join(
        "\n".join(
            [
                f"{topic}:",
                *[f"  {job.__name__:28} {job.__doc__.splitlines()[0]}" for job in jobs],
            ]
        )
        for topic, jobs in topics.items()
    )


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def build_parser(topics: Topics = TOPICS) -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser_kwargs = {"formatter_class": argparse.RawDescriptionHelpFormatter}
    parser = argparse.ArgumentParser(
        prog="trackloom", epilog=_format_job_overview(topics), **parser_kwargs
    )
    subparsers = parser.add_subparsers(
        dest="job", metavar="JOB", required=True, help="one of the jobs below"
    )
    for job in chain(*topics.values()):
        subparser = subparsers.add_parser(
            job.__name__, description=inspect.getdoc(job), **parser_kwargs
        )
        subparser.set_defaults(function=job)
        for parameter in _get_job_parameters(job):
            required_or_default = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            option_kwargs = _JOB_OPTIONS.get(parameter.name, {})
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **option_kwargs,
                **required_or_default,
            )
        subparser.add_argument(
            "--save",
            metavar="DIR",
            help="a new folder for the result, instead of showing its start",
        )
        subparser.add_argument(
            "--format",
            choices=["parquet", "json"],
            default="parquet",
            help="format for --save",
        )
        subparser.add_argument(
            "--conf",
            metavar="NAME=VALUE",
            type=_setting,
            action="append",
            default=[],
            help="a Spark setting",
        )
    return parser


def main(argv: Sequence[str] | None = None, topics: Topics = TOPICS) -> None:
    """Run one job. Exceptions propagate so that a scheduler can detect failure from the exit status."""
    args = build_parser(topics).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("trackloom").setLevel(logging.INFO)

    job = args.function
    spark = build_session(f"trackloom {args.job}", dict(args.conf))
    result_df = job(
        spark,
        **{
            parameter.name: getattr(args, parameter.name)
            for parameter in _get_job_parameters(job)
        },
    )
    if args.save:
        result_df.write.save(args.save, args.format)
    else:
        result_df.show(truncate=40)
