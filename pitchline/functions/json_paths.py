"""Where a JSON text has values, and of which types."""

from __future__ import annotations

import json
import sys
from collections import Counter

from pitchline.functions.repeated_keys import MAX_DEPTH, pointer

_NAMES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer", float: "number"}


def value_types(body: str) -> Counter[tuple[str, str]]:
    """How many values of each (path, type) a JSON text has, itself included.

    A path is a JSON Pointer with '*' for every array position. A number is an 'integer' when it is
    written without fraction and exponent. Of a repeated key only the last value counts.
    """
    sys.setrecursionlimit(max(sys.getrecursionlimit(), MAX_DEPTH))
    # Only the kind of a number matters, and it may have any number of digits.
    value = json.loads(body, parse_int=lambda _: 0, parse_float=lambda _: 0.0, strict=False)
    found: Counter[tuple[str, str]] = Counter()
    left = [("", value)]
    while left:
        path, value = left.pop()
        found[path, _NAMES[type(value)]] += 1
        if isinstance(value, dict):
            left.extend((path + pointer(key), item) for key, item in value.items())
        elif isinstance(value, list):
            left.extend((f"{path}/*", item) for item in value)
    return found
