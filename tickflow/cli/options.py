"""Generate command-line options from a function's keyword-only parameters."""

import argparse
import inspect
import types
import typing
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame

_MAX_DISPLAY_ROWS = 50


def instant(text: str) -> datetime:
    """Parse ``now`` or an ISO-8601 timestamp, assuming UTC if no time zone is given."""
    parsed = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def day(text: str) -> date:
    return date.fromisoformat(text)


def seconds(text: str) -> timedelta:
    return timedelta(seconds=int(text))


def name_and_value(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name.strip(), value


def read_settings(path: str | None) -> dict[str, str]:
    """Parse a file of NAME=VALUE lines, skipping blanks and comments. Return ``{}`` if no path is given."""
    lines = map(str.strip, Path(path).read_text().splitlines()) if path else []
    return dict(
        name_and_value(line) for line in lines if line and not line.startswith("#")
    )


def _get_keyword_only_params(function: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def add_keyword_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    """Add ``--some-name`` for each keyword-only parameter ``some_name``, with its type and default."""
    for parameter in _get_keyword_only_params(function):
        flag = "--" + parameter.name.replace("_", "-")
        value_type = parameter.annotation
        if value_type is bool:
            parser.add_argument(flag, action="store_true")
            continue
        origin = typing.get_origin(value_type)
        if origin in (Sequence, types.UnionType):
            value_type = typing.get_args(value_type)[0]
        converter = {datetime: instant, date: day, timedelta: seconds}.get(
            value_type, value_type
        )
        is_required = parameter.default is parameter.empty
        parser.add_argument(
            flag,
            type=converter,
            nargs="+" if origin is Sequence else None,
            required=is_required,
            default=parameter.default,
            metavar=converter.__name__.upper(),
            help=(
                "default: %(default)s"
                if parameter.default and not is_required
                else None
            ),
        )


def get_keyword_values(args: argparse.Namespace, function: Callable) -> dict:
    """Return the parsed values of the options that ``add_keyword_options`` added for ``function``."""
    return {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_keyword_only_params(function)
    }


def show_or_write(df: DataFrame, output: str | None) -> None:
    """Write ``df`` to a new Parquet folder at ``output``, or show its first rows if ``output`` is None."""
    if output is None:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)
    else:
        df.write.parquet(output)
