"""Command-line interface: ``python -m duecast JOB DATA_DIR [options]``.

Options are derived from each job's signature, plus the ``Settings`` fields if it accepts ``settings``.
"""

import argparse
import dataclasses
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from duecast.errors import DataQualityError
from duecast.jobs.catalogue import JOBS
from duecast.session import build_session
from duecast.settings import Settings

_SETTING_FIELDS = dataclasses.fields(Settings)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="duecast", description="Receivables analytics and collection forecasting."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        _add_job_arguments(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and return the exit code: 0 on success, 1 if a data quality check fails."""
    options = vars(build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    result_path = options.pop("result")
    preview_rows = options.pop("preview")
    if overrides := {
        field.name: options.pop(field.name)
        for field in _SETTING_FIELDS
        if field.name in options
    }:
        options["settings"] = Settings(
            **{name: _list_to_tuple(value) for name, value in overrides.items()}
        )
    try:
        result = job(build_session(), **options)
    except DataQualityError as error:
        print(error, file=sys.stderr)
        return 1
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show(preview_rows)
    return 0


def _add_job_arguments(
    parser: argparse.ArgumentParser, job: Callable[..., object]
) -> None:
    parser.add_argument("data_dir", help="the folder of input tables")
    parser.add_argument(
        "--result", help="write the returned table to this new Parquet folder"
    )
    parser.add_argument(
        "--preview",
        type=int,
        default=20,
        help="rows to print when there is no --result",
    )
    for name, parameter in inspect.signature(job).parameters.items():
        if name == "settings":
            group = parser.add_argument_group("settings")
            for field in _SETTING_FIELDS:
                group.add_argument(
                    _to_cli_flag(field.name),
                    **_argument_options(field.type, field.default),
                )
        elif parameter.default is not inspect.Parameter.empty:
            parser.add_argument(
                _to_cli_flag(name),
                **_argument_options(parameter.annotation, parameter.default),
            )


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _argument_options(arg_type: Any, default: object) -> dict[str, Any]:
    """Return ``add_argument`` kwargs for a type annotation. Omitted options use the job's defaults."""
    kwargs = {"default": argparse.SUPPRESS, "help": f"default: {default}"}
    if isinstance(arg_type, UnionType):
        arg_type = next(
            member for member in get_args(arg_type) if member is not NoneType
        )
    if get_origin(arg_type) in (Sequence, tuple):
        arg_type, kwargs["nargs"] = get_args(arg_type)[0], "*"
    if arg_type is bool:
        return kwargs | {"action": "store_true"}
    return kwargs | {"type": date.fromisoformat if arg_type is date else arg_type}


def _list_to_tuple(value: Any) -> Any:
    return tuple(value) if isinstance(value, list) else value
