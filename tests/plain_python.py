"""Simple single-machine reference implementations used to verify the library's results."""

import math
import re
from datetime import date, datetime

import numpy as np

from rampwise.functions.parsing import MISSING_MARKERS

# Exclude the four ASCII separators that Python treats as whitespace but Unicode does not.
_WHITESPACE = "".join(
    char
    for char in map(chr, range(0x3001))
    if char.isspace() and char not in "\x1c\x1d\x1e\x1f"
)


def text(raw: str | None) -> str | None:
    value = (raw or "").strip(_WHITESPACE)
    return None if value in ("", *MISSING_MARKERS) else value


def number(raw: str | None) -> float | None:
    value = text(raw) or ""
    if not re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", value, re.ASCII | re.IGNORECASE
    ):
        return None
    return float(value) if math.isfinite(float(value)) else None


def flag(raw: str | None) -> int:
    return int(number(raw) == 1 or (text(raw) or "").lower() in ("y", "true"))


def _parse_temporal(raw: str | None, pattern: str, target_type: type):
    match = re.fullmatch(pattern, text(raw) or "", re.ASCII)
    try:
        return target_type(*map(int, match.groups("0"))) if match else None
    except ValueError:
        return None


def day(raw: str | None) -> date | None:
    return _parse_temporal(raw, r"(\d{4})-(\d\d)-(\d\d)", date)


def time(raw: str | None) -> datetime | None:
    return _parse_temporal(
        raw, r"(\d{4})-(\d\d)-(\d\d)[T ](\d\d):(\d\d)(?::(\d\d))?Z?", datetime
    )


def isotonic(values, labels) -> tuple[np.ndarray, np.ndarray]:
    """Fit isotonic regression with the max-min formula and return the distinct inputs and their fitted values."""
    points, inverse = np.unique(values, return_inverse=True)
    cum_counts = np.concatenate([[0], np.bincount(inverse).cumsum()])
    cum_positives = np.concatenate([[0], np.bincount(inverse, labels).cumsum()])
    fitted = np.zeros(len(points))
    for start in range(len(points)):
        means = (cum_positives[start + 1 :] - cum_positives[start]) / (
            cum_counts[start + 1 :] - cum_counts[start]
        )
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate(means[::-1])[::-1]
        )
    return points, fitted
