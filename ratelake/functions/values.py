"""Lenient typing of rate text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratelake.spec import NUMBER_PATTERN

_SPACE = r"[ \t\n\x0b\f\r]*+"
# The pattern of a number, white space around it included: casts ignore that, so no text is trimmed first.
_SPACED_NUMBER = NUMBER_PATTERN.replace("^", f"^{_SPACE}", 1).replace("$", f"{_SPACE}$")


def parse_rate(text) -> Column:
    """Rate text to double; anything but a plain decimal number or infinity is NULL.

    ``try_cast`` alone would accept ``1d``, hexadecimal and ``NaN``, so the
    text is checked against a pattern first and the value never becomes NaN.
    """
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(_SPACED_NUMBER), t.try_cast("double"))
