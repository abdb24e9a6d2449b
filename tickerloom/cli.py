"""Command-line interface with one subcommand per job and options derived from the job's signature."""

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import NoneType, UnionType

from tickerloom.jobs import JOBS
from tickerloom.operators.panel import ManualPrice
from tickerloom.session import build_session


def added_price(text: str) -> ManualPrice:
    """Parse a manual price in the format SYMBOL,yyyy-MM-dd,PRICE."""
    symbol, trade_date, price = text.rsplit(",", 2)
    return ManualPrice(symbol, date.fromisoformat(trade_date), float(price))


_TYPE_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    ManualPrice: added_price,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, then write its result to Parquet or show its first rows."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tickerloom").setLevel(logging.INFO)
    job = JOBS[options["job"]]
    job_kwargs = _build_kwargs(job, options)
    spark_conf = dict(setting.split("=", 1) for setting in options["conf"])
    result_df = job(build_session(options["master"], spark_conf), **job_kwargs)
    if options["output"]:
        result_df.write.parquet(options["output"])
    else:
        result_df.show(options["show"], truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all jobs. Pass @FILE to read options from a file, one per line."""
    parser = argparse.ArgumentParser(prog="tickerloom", fromfile_prefix_chars="@")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        _add_options(subparser, job, required=True)
        runtime_group = subparser.add_argument_group("running")
        runtime_group.add_argument(
            "--master", help="the Spark master, if spark-submit does not set it"
        )
        runtime_group.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a Spark setting",
        )
        runtime_group.add_argument(
            "--output", help="write the whole result as Parquet to this new folder"
        )
        runtime_group.add_argument(
            "--show", type=int, default=20, help="otherwise show this many rows"
        )
    return parser


def _get_parameters(function: Callable) -> dict[str, tuple[type, object]]:
    """Return the type (with `| None` stripped) and default of each parameter except `spark`."""
    parameters = {}
    for name, parameter in inspect.signature(function).parameters.items():
        param_type = parameter.annotation
        if isinstance(param_type, UnionType):
            (param_type,) = set(typing.get_args(param_type)) - {NoneType}
        parameters[name] = param_type, parameter.default
    parameters.pop("spark", None)
    return parameters


def _add_options(
    parser, function: Callable, required: bool, defaults: object = None
) -> None:
    """Add one option per parameter, expanding settings dataclasses into one option per field."""
    for name, (param_type, default) in _get_parameters(function).items():
        if dataclasses.is_dataclass(param_type):
            _add_options(
                parser.add_argument_group(name),
                param_type,
                required=False,
                defaults=default,
            )
            continue
        default = getattr(defaults, name, default)
        has_default = default is not inspect.Parameter.empty
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            default=argparse.SUPPRESS,
            required=required and not has_default,
            help=f"default: {default}" if has_default else None,
            **_argparse_type_options(param_type),
        )


def _argparse_type_options(param_type: type) -> dict:
    if param_type is bool:
        return {"action": "store_true"}
    if typing.get_origin(param_type) is typing.Literal:
        return {"choices": typing.get_args(param_type)}
    if typing.get_origin(param_type) is tuple:
        return {"nargs": "*", **_argparse_type_options(typing.get_args(param_type)[0])}
    return {"type": _TYPE_PARSERS.get(param_type, param_type)}


def _build_kwargs(function: Callable, options: dict) -> dict:
    """Build keyword arguments from the parsed options. Omitted parameters keep their defaults."""
    kwargs = {}
    for name, (param_type, default) in _get_parameters(function).items():
        if not dataclasses.is_dataclass(param_type):
            if name in options:
                kwargs[name] = (
                    tuple(options[name])
                    if isinstance(options[name], list)
                    else options[name]
                )
        elif fields := _build_kwargs(param_type, options):
            kwargs[name] = (
                dataclasses.replace(default, **fields)
                if default
                else param_type(**fields)
            )
    return kwargs
