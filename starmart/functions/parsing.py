"""Text-to-type parsing of staging values.

Staging holds everything as text, often dirty.  Parsing never raises: a value
that does not parse becomes NULL, whatever the session's ANSI setting.  The
rules follow the lenient casts of the original load job:

* integers: surrounding whitespace and control characters are ignored, an
  optional sign, ASCII digits, and an optional fractional part that is
  truncated (``'3.7'`` -> 3, ``'.'`` -> 0); anything else, or a value outside
  the 32-bit range, is NULL;
* decimals: Java ``BigDecimal`` syntax after trimming (``'1e2'`` is 100),
  rounded half-up to the target scale (``'1.005'`` -> 1.01); overflow is NULL;
* dates: ``M/d/yyyy`` with optional zero padding (``'1/3/2021'`` and
  ``'01/03/2021'`` are one day); impossible days, other layouts and stray
  spaces are NULL.

All three are built-in expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = "M/d/yyyy"

# Characters the integer cast ignores around a value: ASCII control characters and space.
_EDGE_CHARS = "".join(chr(i) for i in range(0x21))
# What the integer cast accepts: optional sign, digits and optional fraction, or a fraction alone.
_WHOLE_SHAPE = r"^[+-]?[0-9]+(\.[0-9]*)?$"
_FRACTION_SHAPE = r"^[+-]?\.[0-9]*$"


def parse_int(text: Column) -> Column:
    """Lenient text-to-int parse: trims, truncates a fraction, NULL on junk or overflow."""
    trimmed = F.btrim(text, F.lit(_EDGE_CHARS))
    # Few and short expressions: Java compiles only small methods, and a table's columns share one.
    return F.when(trimmed.rlike(_WHOLE_SHAPE), F.substring_index(trimmed, ".", 1).try_cast("int")).when(
        trimmed.rlike(_FRACTION_SHAPE), F.lit(0))


def parse_decimal(text: Column, precision: int, scale: int) -> Column:
    """Text to ``decimal(precision, scale)``, rounding half-up; NULL on junk or overflow."""
    return text.try_cast(f"decimal({precision},{scale})")


def parse_date(text: Column) -> Column:
    """Text in ``M/d/yyyy`` to a date; NULL when it does not parse."""
    return F.try_to_date(text, DATE_PATTERN)


def is_blank(text: Column) -> Column:
    """True when the text is NULL or only white space."""
    return text.isNull() | text.rlike(r"^\s*$")
