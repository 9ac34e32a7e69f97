"""Command-line interface. Each plan is a subcommand, and its keyword-only parameters are options."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import Any, get_args

from jobscope.answering.answers import ask
from jobscope.functions.times import utc_now
from jobscope.plans.catalog import PLANS
from jobscope.plans.defaults import SNAPSHOT_TIME
from jobscope.session import build_session
from jobscope.sources import Sources


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    data_dir = options.pop("data_dir")
    spark = build_session(options.pop("master"))
    if command == "ask":
        print(
            *ask(
                options["questions"], Sources.in_folder(spark, data_dir), options["now"]
            ),
            sep="\n\n",
        )
        return
    output_path = options.pop("save")
    num_rows = options.pop("rows")
    result = PLANS[command](spark, data_dir, **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "data_dir", help="folder that holds <table>.parquet for each input table"
    )
    common.add_argument(
        "--master", help="Spark master URL, unless spark-submit supplies it"
    )
    parser = argparse.ArgumentParser(
        prog="jobscope", description="Job operations and lineage analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    ask_parser = subparsers.add_parser(
        "ask", parents=[common], help="Answer a few questions, as one conversation."
    )
    ask_parser.add_argument("questions", nargs="+")
    _add_option(ask_parser, "now", datetime, SNAPSHOT_TIME)

    for name, plan in PLANS.items():
        plan_parser = subparsers.add_parser(
            name, parents=[common], help=plan.__doc__, description=plan.__doc__
        )
        plan_parser.add_argument(
            "--save", metavar="PATH", help="write the result as Parquet to a new folder"
        )
        plan_parser.add_argument(
            "--rows", type=int, default=20, help="how many rows to print if not saving"
        )
        for parameter in inspect.signature(plan).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(
                    plan_parser, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    arg_type: Callable[[str], Any] = next(iter(get_args(annotation)), annotation)
    hint = ""
    if arg_type is datetime:
        arg_type = _parse_datetime
        hint = "a UTC time such as 2024-01-31T06:00, or 'current'; "
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        type=arg_type,
        default=default,
        help=f"{hint}default: {default}",
    )


def _parse_datetime(text: str) -> datetime:
    parsed = utc_now() if text == "current" else datetime.fromisoformat(text)
    if parsed.tzinfo is not None:
        raise argparse.ArgumentTypeError("give the time in UTC, without an offset")
    return parsed
