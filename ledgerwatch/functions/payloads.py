"""Checking and formatting of JSON payloads, one parser for both."""

from __future__ import annotations

import json
import re

from ledgerwatch.operators import ship_by_value

ship_by_value(__name__)

_TOKEN = re.compile(r'"(?:[^"\\]|\\.)*"|[{}\[\],:]|[^\s{}\[\],:"]+')


def _refuse(name: str):
    raise ValueError(f"{name} is not JSON")


def check_payload(text: str | None) -> tuple[str | None, str | None]:
    """``(rejection, None)`` or ``(None, the object indented by two spaces)``.

    Only line breaks and spaces between the parts change: numbers keep all their digits,
    strings their escapes and objects their repeated keys.
    """
    if text is None:
        return "missing", None
    try:
        value = json.loads(text, parse_constant=_refuse, parse_int=str, parse_float=str)
    except (ValueError, RecursionError):
        return "invalid_json", None
    if not isinstance(value, dict):
        return "not_an_object", None
    if not value:
        return "empty_object", None
    out, depth, tokens = [], 0, _TOKEN.findall(text)
    for i, token in enumerate(tokens):
        before = tokens[i - 1] if i else ""
        if token in "}]":
            depth -= 1
        if before and (before in "{[," or token in "}]") and not (before in "{[" and token in "}]"):
            out.append("\n" + "  " * depth)
        out.append(": " if token == ":" else token)
        if token in "{[":
            depth += 1
    return None, "".join(out)
