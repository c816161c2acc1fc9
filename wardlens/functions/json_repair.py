"""Executor-side fallback parser for JSON that Spark's parser rejects.

Spark fails on duplicate keys, very long strings, long numbers and deep nesting, all of which are
valid JSON. This module validates the full document and prunes it to the required fields so that
Spark can parse the result.
"""

import json
import math
import re
from collections.abc import Set
from typing import Any

_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[\[\]{}]', re.DOTALL)
# Nesting levels passed to Python's parser at a time. All required fields are far shallower.
_LEVELS = 50
# Maximum string length that Spark can parse, in UTF-16 code units.
_LONGEST_STRING = 20_000_000


def prune_json(text: str, keys: Set[str]) -> str | None:
    """Return the document with only ``keys`` retained at every level, or None if it is malformed.

    Duplicate keys keep their last value. Strings that exceed Spark's length limit become null.
    """
    try:
        return _serialize_json(_parse_json(_strip_deep_nesting(text)), keys)
    except ValueError:
        return None


def _parse_json(text: str) -> Any:
    def reject_constant(name: str) -> None:
        raise ValueError(f"{name} is not JSON")

    def parse_int(digits: str) -> int | float:
        return int(digits) if len(digits) < 100 else float(digits)

    return json.loads(text, parse_int=parse_int, parse_constant=reject_constant)


def _strip_deep_nesting(text: str) -> str:
    """Validate deeply nested values, innermost first, and replace them with empty arrays."""
    stack, depth, offset = [[]], 0, 0
    for token in _STRING_OR_BRACKET.finditer(text):
        char = text[token.start()]
        if char in "[{":
            depth += 1
            if depth % _LEVELS == 0:
                stack[-1].append(text[offset : token.start()])
                stack.append([])
                offset = token.start()
        elif char in "]}":
            if not depth:
                raise ValueError("a bracket closes nothing")
            if depth % _LEVELS == 0:
                _parse_json("".join(stack.pop()) + text[offset : token.end()])
                stack[-1].append("[]")
                offset = token.end()
            depth -= 1
    if depth:
        raise ValueError("a bracket is left open")
    return "".join(stack[0]) + text[offset:]


def _serialize_json(value: Any, keys: Set[str]) -> str:
    if isinstance(value, dict):
        members = (
            f'"{key}":{_serialize_json(value[key], keys)}'
            for key in value
            if key in keys
        )
        return f"{{{','.join(members)}}}"
    if isinstance(value, list):
        return f"[{','.join(_serialize_json(item, keys) for item in value)}]"
    if isinstance(value, float) and math.isinf(value):
        return "1e999" if value > 0 else "-1e999"
    if (
        isinstance(value, str)
        and len(value.encode("utf-16", "replace")) > 2 * _LONGEST_STRING
    ):
        return "null"
    return json.dumps(value)
