"""From a function's typed parameters to command-line options."""

import argparse
import inspect
import re
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from kerbline.functions.time import Interval

_DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def time(text: str) -> datetime:
    """An ISO 8601 time, in UTC unless it names an offset."""
    value = datetime.fromisoformat(text)
    return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value


def interval(text: str) -> Interval:
    """Two times with a slash between them."""
    start, end = text.split("/")
    return Interval(time(start), time(end))


def duration(text: str) -> timedelta:
    """A length of time such as ``5s``, ``10m``, ``12h`` or ``7d``."""
    if not re.fullmatch(r"[0-9]+[smhd]", text):
        raise ValueError(text)
    return timedelta(**{_DURATION_UNITS[text[-1]]: int(text[:-1])})


_OPTIONS_BY_TYPE = {
    str: {},
    str | None: {},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    datetime: {"type": time, "metavar": "TIME"},
    timedelta: {"type": duration, "metavar": "N{s,m,h,d}"},
    Interval: {"type": interval, "metavar": "START/END"},
    Sequence[Interval]: {"type": interval, "metavar": "START/END", "nargs": "+"},
    Sequence[str]: {"nargs": "+"},
}


def add_command(
    commands: argparse._SubParsersAction,
    function: Callable,
    shared: argparse.ArgumentParser,
) -> None:
    """Offer a function of a session as a subcommand. Parameters that text cannot express keep their defaults."""
    description = inspect.getdoc(function)
    command = commands.add_parser(
        function.__name__.replace("_", "-"),
        help=description.partition("\n")[0].replace("%", "%%"),
        description=description,
        parents=[shared],
    )
    command.set_defaults(function=function)
    _session, *parameters = inspect.signature(function).parameters.values()
    for parameter in parameters:
        if parameter.annotation in _OPTIONS_BY_TYPE:
            option = f"--{parameter.name.replace('_', '-')}"
            command.add_argument(
                option,
                **_OPTIONS_BY_TYPE[parameter.annotation],
                **_get_default_options(parameter),
            )


def _get_default_options(parameter: inspect.Parameter) -> dict[str, object]:
    value = parameter.default
    if value is parameter.empty:
        return {"required": True}
    shown = " ".join(map(str, value)) if isinstance(value, tuple) else value
    return {"default": value, "help": f"default {shown}" if shown else None}
