"""Run a job from the command line. Its options are the arguments of its function."""

import argparse
import dataclasses
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from valuesift.catalog import JOBS
from valuesift.config import Thresholds
from valuesift.errors import ChangedSettingsError, MissingInputError, SchemaError
from valuesift.session import build_session


def instant(text: str) -> datetime:
    """An ISO date or time, in UTC unless it names a zone."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def batch(text: str) -> tuple[datetime | None, datetime | None]:
    """SINCE..BEFORE, of which either may be left out."""
    since, before = text.split("..")
    return instant(since) if since else None, instant(before) if before else None


def start(text: str) -> date | None:
    """The date before which a pass stops, or "end"."""
    return None if text == "end" else date.fromisoformat(text)


def run(text: str) -> tuple[date, Thresholds]:
    """A run date, screened with the default thresholds."""
    return date.fromisoformat(text), Thresholds()


_VALUE_PARSERS = {date: date.fromisoformat, datetime: instant}
_LIST_PARSERS = {"batches": batch, "starts": start, "runs": run}


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """The job's arguments after the session and the input folder."""
    return list(inspect.signature(job).parameters.values())[2:]


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: type, default
) -> None:
    flag = "--" + name.replace("_", "-")
    if name in _LIST_PARSERS:
        reader = _LIST_PARSERS[name]
        parser.add_argument(
            flag, type=reader, nargs="+", default=default, help=reader.__doc__
        )
    else:
        kind = (typing.get_args(annotation) or (annotation,))[0]
        reader = _VALUE_PARSERS.get(kind, kind)
        parser.add_argument(
            flag, type=reader, default=default, help="default: %(default)s"
        )


def build_parser() -> argparse.ArgumentParser:
    """One subcommand per job. A dataclass argument gives one option per field."""
    parser = argparse.ArgumentParser(prog="valuesift", description=__doc__)
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        about = inspect.getdoc(job)
        command = commands.add_parser(
            name, help=about.splitlines()[0], description=about
        )
        command.add_argument("data_dir", help="the folder of input tables")
        command.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new folder"
        )
        command.add_argument(
            "--show", type=int, default=20, help="or print this many rows"
        )
        for setting in _get_job_parameters(job):
            if dataclasses.is_dataclass(setting.annotation):
                for field in dataclasses.fields(setting.annotation):
                    _add_option(command, field.name, field.type, field.default)
            else:
                _add_option(command, setting.name, setting.annotation, setting.default)
    return parser


def _build_argument(setting: inspect.Parameter, options: argparse.Namespace):
    if not dataclasses.is_dataclass(setting.annotation):
        return getattr(options, setting.name)
    fields = dataclasses.fields(setting.annotation)
    return setting.annotation(
        **{field.name: getattr(options, field.name) for field in fields}
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. The exit status is 1 if its inputs are missing or malformed."""
    parser = build_parser()
    options = parser.parse_args(argv)
    job = JOBS[options.job]
    try:
        arguments = {
            setting.name: _build_argument(setting, options)
            for setting in _get_job_parameters(job)
        }
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("valuesift").setLevel(logging.INFO)
    try:
        result = job(build_session(), options.data_dir, **arguments)
    except (ChangedSettingsError, MissingInputError, SchemaError) as error:
        print(f"{options.job} failed: {error}", file=sys.stderr)
        return 1
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.show, truncate=False)
    return 0
