"""The command line: ``python -m parcelworks JOB --input-dir DIR --output-dir DIR [settings]``.

A job's options are its keyword parameters, so the two can never disagree.
"""

import argparse
import dataclasses
import inspect
import itertools
import json
import logging
import types
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from typing import Any, get_args, get_origin

from pyspark.errors import AnalysisException

from parcelworks import storage
from parcelworks.catalog import Job, discover_jobs
from parcelworks.errors import JobError
from parcelworks.session import build_session
from parcelworks.sinks.tables import write_table

log = logging.getLogger("parcelworks")


def _non_null_types(hint: Any) -> list:
    """Return the types allowed by a type hint, excluding None."""
    member_types = get_args(hint) if isinstance(hint, types.UnionType) else [hint]
    return [
        member_type for member_type in member_types if member_type is not types.NoneType
    ]


def _is_object(hint: Any) -> bool:
    return dataclasses.is_dataclass(hint) or get_origin(hint) is Mapping


def convert_argument(value: Any, hint: Any) -> Any:
    """Convert a command-line string or parsed JSON value to the type ``hint``.

    Dates and datetimes are given as ISO strings, durations as seconds, and dataclasses and mappings as JSON objects.
    """
    if value is None:
        return None
    candidates = _non_null_types(hint)
    if (
        any(map(_is_object, candidates))
        and isinstance(value, str)
        and (len(candidates) == 1 or value.startswith("{"))
    ):
        value = json.loads(value)
    hint = next(
        (
            candidate
            for candidate in candidates
            if _is_object(candidate) == isinstance(value, dict)
        ),
        None,
    )
    if hint is None or (get_origin(hint) is Sequence) != isinstance(value, list):
        raise ValueError(f"{value!r} has the wrong shape")
    if dataclasses.is_dataclass(hint):
        field_types = {field.name: field.type for field in dataclasses.fields(hint)}
        if unknown_fields := value.keys() - field_types.keys():
            raise ValueError(
                f"{hint.__name__} has no {', '.join(sorted(unknown_fields))}"
            )
        return hint(
            **{
                name: convert_argument(item, field_types[name])
                for name, item in value.items()
            }
        )
    if get_origin(hint) is Mapping:
        return {
            key: convert_argument(item, get_args(hint)[1])
            for key, item in value.items()
        }
    if get_origin(hint) is Sequence:
        return tuple(convert_argument(item, get_args(hint)[0]) for item in value)
    if hint is timedelta:
        return timedelta(seconds=float(value))
    return hint.fromisoformat(value) if hint in (date, datetime) else hint(value)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    # Require run_id: with a default, a later repair of the same request would look like a rerun and enqueue nothing.
    required = parameter.default is parameter.empty or parameter.name == "run_id"
    hint = parameter.annotation
    primary_type = _non_null_types(parameter.annotation)[0]
    if hint is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
        return
    is_sequence = get_origin(primary_type) is Sequence

    def parse(text: str) -> Any:
        try:
            return convert_argument(
                text, get_args(primary_type)[0] if is_sequence else hint
            )
        except (TypeError, ValueError, JobError) as error:
            raise argparse.ArgumentTypeError(str(error)) from error

    if dataclasses.is_dataclass(primary_type):
        help_text = f"JSON object with {', '.join(field.name for field in dataclasses.fields(primary_type))}"
    elif hint is timedelta:
        help_text = f"seconds; default: {parameter.default.total_seconds():g}"
    else:
        help_text = (
            "" if required or parameter.default is None else "default: %(default)s"
        )
    parser.add_argument(
        flag,
        type=parse,
        nargs="+" if is_sequence else None,
        required=required,
        default=parameter.default,
        help=help_text,
    )


def _format_job_list(jobs: Mapping[str, Job]) -> str:
    """Format each job's name and docstring summary, grouped by package."""
    lines = []
    for package, group in itertools.groupby(
        jobs.values(), lambda job: job.__module__.split(".")[-2]
    ):
        lines += [
            "",
            f"{package}:",
            *(f"  {job.__name__:<30} {job.__doc__.splitlines()[0]}" for job in group),
        ]
    return "\n".join(lines)


def build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="parcelworks",
        description="Run one job over a folder of tables.",
        epilog=_format_job_list(jobs),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(
        dest="job", required=True, metavar="JOB", help="one of the jobs below"
    )
    for name, job in jobs.items():
        subparser = subparsers.add_parser(name, description=inspect.getdoc(job))
        subparser.add_argument(
            "--input-dir", required=True, help="folder that holds the input tables"
        )
        subparser.add_argument(
            "--output-dir",
            required=True,
            help="folder in which the job keeps a folder of its own",
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
    return parser


def main(
    arguments: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    """Run a job and return the exit code. If the job does not write its own output, save its result as a table."""
    jobs = jobs or discover_jobs()
    options = vars(build_parser(jobs).parse_args(arguments))
    name, input_dir, output_dir, conf = map(
        options.pop, ("job", "input_dir", "output_dir", "conf")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(
        f"parcelworks {name}", dict(setting.split("=", 1) for setting in conf)
    )
    try:
        if "output_dir" in inspect.signature(jobs[name]).parameters:
            jobs[name](spark, input_dir, output_dir, **options)
        else:
            write_table(
                jobs[name](spark, input_dir, **options),
                storage.resolve_job_folder(spark, output_dir, name),
            )
    except (JobError, AnalysisException) as error:
        log.error("%s failed: %s", name, error)
        return 1
    finally:
        storage.remove_scratch_folders(spark)
    log.info("%s finished; its output is in %s", name, output_dir)
    return 0
