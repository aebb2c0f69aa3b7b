"""Order-insensitive comparison of a Spark result with reference rows."""

from __future__ import annotations

import math
from datetime import datetime, timezone


def _cell(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return _cell(v.asDict(), digits)
    if isinstance(v, dict):
        return tuple(sorted((k, _cell(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_cell(x, digits) for x in v)
    return v


def normalise(rows, digits: int = 9) -> list:
    return sorted((tuple(_cell(v, digits) for v in r) for r in rows), key=repr)


def assert_same_rows(actual, expected, digits: int = 9) -> None:
    a, e = normalise(actual, digits), normalise(expected, digits)
    if a != e:
        only_a = [r for r in a if r not in e][:5]
        only_e = [r for r in e if r not in a][:5]
        raise AssertionError(
            f"{len(a)} rows vs {len(e)} expected\nonly in result: {only_a}\nonly expected: {only_e}"
        )
