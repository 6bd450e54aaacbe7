"""Keys that occur more than once in an object of a JSON text."""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator
from decimal import Decimal

# A body may nest deeper than Python's usual limit of calls.
MAX_DEPTH = 20_000


class _Object(list):
    """A JSON object as its (key, value) pairs, repeated keys included."""


def _comparable(value):
    """A value that equals another one exactly when both are the same JSON value: numbers compare by
    value, key order is ignored and a repeated key counts with its last value."""
    if isinstance(value, _Object):
        return "object", frozenset((k, _comparable(v)) for k, v in dict(value).items())
    if isinstance(value, list):
        return "array", tuple(_comparable(v) for v in value)
    return type(value).__name__, value


def pointer(key: str) -> str:
    return "/" + key.replace("~", "~0").replace("/", "~1")


def _search(value, path: str) -> Iterator[tuple[str, str, int, bool]]:
    if isinstance(value, _Object):
        last = dict(value)
        if len(last) < len(value):
            found: dict[str, list] = {}
            for key, item in value:
                found.setdefault(key, []).append(item)
            for key, items in found.items():
                if len(items) > 1:
                    final = _comparable(items[-1])
                    yield path + pointer(key), key, len(items), any(_comparable(i) != final for i in items[:-1])
        for key, item in last.items():
            yield from _search(item, path + pointer(key))
    elif isinstance(value, list):
        for i, item in enumerate(value):
            yield from _search(item, f"{path}/{i}")


def repeated_keys(body: str) -> list[tuple[str, str, int, bool]]:
    """(JSON Pointer, key, occurrences, whether an earlier value differs from the last) of every
    repeated key. Of a repeated key only the last value is searched further."""
    sys.setrecursionlimit(max(sys.getrecursionlimit(), MAX_DEPTH))
    parsed = json.loads(body, object_pairs_hook=_Object, parse_int=Decimal, parse_float=Decimal, strict=False)
    return list(_search(parsed, ""))
