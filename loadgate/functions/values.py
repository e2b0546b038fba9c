"""Value rules every load uses, as column expressions.

A raw field is first trimmed of spaces; empty is *blank*. Otherwise:

* int / bigint: an optional sign and digits within 32 / 64 bits;
* decimal(p,s): an optional sign, digits, an optional point and digits,
  rounded half up to ``s`` places, with at most ``p - s`` integer digits;
* double: a decimal number, optionally with an exponent;
* date: ``yyyy-M-d`` (four-digit year, one or two digit month and day)
  naming a real calendar day;
* timestamp_ntz: such a date with an optional ``H:m:s`` time.

``Formats`` can allow other dates, and decimals with commas. Anything else is
*unparseable*. Strings are kept exactly; only an empty field becomes null. Each rule is a regular expression gate followed by a
``try_`` conversion, so bad input gives null instead of an error under
ANSI mode, and nothing leaves the JVM.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
DOUBLE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
GROUPED_PATTERN = r"^[+-]?[0-9]{1,3}(,[0-9]{3})+\.[0-9]+\z"
DECIMAL_COMMA_PATTERN = r"^[+-]?[0-9]+,[0-9]+\z"
STANDARD_DATE = "yyyy-M-d"
TIMESTAMP_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})( ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2}))?\z"


@dataclass(frozen=True)
class Formats:
    """How values may be written.

    ``dates`` are patterns of ``yyyy``, ``MM``, ``dd`` and, for one or two
    digits, ``M`` and ``d``. With ``decimal_commas``, decimals may also have
    commas between groups of three digits if a dot follows (``1,234.56``), or
    one decimal comma and no dot (``1234,56``).
    """

    dates: tuple[str, ...] = (STANDARD_DATE,)
    decimal_commas: bool = False


STANDARD = Formats()
#: Forms found in feeds that nobody corrected.
TOLERANT = Formats((STANDARD_DATE, "d/M/yyyy", "yyyyMMdd"), decimal_commas=True)


def is_numeric_type(spark_type: str) -> bool:
    """Integer and decimal types, whose values a validated load checks."""
    return spark_type in ("int", "bigint") or spark_type.startswith("decimal")


def is_checked_type(spark_type: str) -> bool:
    """Types a validated load checks: int, bigint, decimal and date."""
    return is_numeric_type(spark_type) or spark_type == "date"


def trimmed(raw: Column) -> Column:
    """The raw text without leading and trailing spaces."""
    return F.trim(raw)


def is_blank(raw: Column) -> Column:
    """True when the field is absent or holds only spaces."""
    return raw.isNull() | (F.trim(raw) == "")


def date_gate(pattern: str) -> str | None:
    """Regular expression of dates written in ``pattern``, with exactly so many
    digits; null if the pattern has other parts."""
    digits = {"yyyy": "[0-9]{4}", "MM": "[0-9]{2}", "dd": "[0-9]{2}", "M": "[0-9]{1,2}", "d": "[0-9]{1,2}"}
    parts = re.split("(yyyy|MM|dd|M|d)", pattern)
    if any(re.search("[A-Za-z]", between) for between in parts[::2]):
        return None
    return "^" + "".join(digits.get(part) or re.escape(part) for part in parts) + r"\z"


def parse_date_text(text: Column, pattern: str = STANDARD_DATE) -> Column:
    """Date from text in ``pattern``; null for anything else, no trimming.

    By default months and days may have one digit, years have four."""
    gate, parsed = date_gate(pattern), F.try_to_date(text, pattern)
    return parsed if gate is None else F.when(text.rlike(gate), parsed)


def parse_value(raw: Column, spark_type: str, formats: Formats = STANDARD) -> Column:
    """The raw field typed as ``spark_type``; null when blank or unparseable."""
    if spark_type == "string":
        return F.when(raw != "", raw)
    t = F.trim(raw)
    if spark_type in ("int", "bigint"):
        return F.when(t.rlike(INTEGER_PATTERN), t.try_cast(spark_type))
    if spark_type.startswith("decimal"):
        value = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(spark_type))
        if formats.decimal_commas:
            # After the plain form, which most values have.
            value = (value.when(t.rlike(GROUPED_PATTERN), F.replace(t, F.lit(","), F.lit("")).try_cast(spark_type))
                     .when(t.rlike(DECIMAL_COMMA_PATTERN), F.replace(t, F.lit(","), F.lit(".")).try_cast(spark_type)))
        return value
    if spark_type == "double":
        return F.when(t.rlike(DOUBLE_PATTERN), t.try_cast("double"))
    if spark_type == "date":
        return F.coalesce(*[parse_date_text(t, pattern) for pattern in formats.dates])
    if spark_type == "timestamp_ntz":
        parts = [F.regexp_extract(t, TIMESTAMP_PATTERN, i) for i in (1, 2, 3, 5, 6, 7)]
        nums = [F.when(p != "", p.cast("int")).otherwise(F.lit(0)) for p in parts]
        return F.when(t.rlike(TIMESTAMP_PATTERN), F.try_make_timestamp_ntz(*nums))
    raise ValueError(f"no value rule for type {spark_type!r}")


def is_unparseable(raw: Column, spark_type: str, formats: Formats = STANDARD) -> Column:
    """True when the field is not blank and does not parse as ``spark_type``."""
    if spark_type == "string":
        return F.lit(False)
    return ~is_blank(raw) & parse_value(raw, spark_type, formats).isNull()
