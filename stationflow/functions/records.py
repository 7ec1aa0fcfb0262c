"""Column expressions for station records: payload fields, validation, colours and rendering.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one alert type counted as green; every other type, in any spelling, is red.
GREEN_TYPE = "clear"

# Factor of the as-coded "Fahrenheit" conversion and of the true one.
CODED_FACTOR = 1.9
FAHRENHEIT_FACTOR = 1.8

# Characters with the Unicode property White_Space.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))

# Rejection reasons, in the order they are tested.
NULL_VALUE = "null_value"
MISSING_FIELD = "missing_field"
NOT_INTEGER = "not_integer"
OUT_OF_RANGE = "out_of_range"
PADDED = "padded"


def fields(value: Column, sep: str = ":") -> Column:
    """Split a payload at every separator, keeping empty and trailing fields."""
    return F.split(value, sep, -1)


def field(value: Column, index: int, sep: str = ":") -> Column:
    """The ``index``-th (0-based) field of a payload, or null when it has fewer fields."""
    return F.get(fields(value, sep), index)


def first_field(value: Column, sep: str = ":") -> Column:
    """Text before the first separator (the whole value when there is none)."""
    return F.substring_index(value, sep, 1)


def second_field(value: Column, sep: str = ":") -> Column:
    """Text between the first and second separator; null without a separator."""
    return F.when(F.instr(value, sep) > 0, F.substring_index(F.substring_index(value, sep, 2), sep, -1))


_DIGITS = list("0123456789")


def _sign_digit_ends(text: Column) -> Column:
    return F.substring(text, 1, 1).isin(["+", "-", *_DIGITS]) & F.substring(text, -1, 1).isin(_DIGITS)


def is_signed_digits(text: Column) -> Column:
    """True for one optional leading '+' or '-' followed by ASCII digits, within the int range.

    The int cast accepts exactly a sign and ASCII digits once surrounding white
    space and control characters are trimmed; requiring the text to start with
    a sign or digit and end with a digit rules those characters out.
    """
    return text.try_cast("int").isNotNull() & _sign_digit_ends(text)


def is_digit_text(text: Column) -> Column:
    """The sign-and-digits shape, whatever the magnitude.

    Up to 18 characters the long cast decides (it cannot overflow there);
    longer texts must be digits after their first character.
    """
    rest = F.substring(text, 2, 1 << 30)
    shape = F.when(F.length(text) <= 18, text.try_cast("long").isNotNull()) \
        .otherwise(F.translate(rest, "0123456789", "") == F.lit(""))
    return _sign_digit_ends(text) & shape


def reading_reject_reason(value: Column) -> Column:
    """Why a reading payload is invalid, or null when it parses."""
    second = second_field(value)
    return (
        F.when(value.isNull(), F.lit(NULL_VALUE))
        .when(second.isNull() | (second == ""), F.lit(MISSING_FIELD))
        .when(~is_digit_text(second), F.lit(NOT_INTEGER))
        .when(second.try_cast("int").isNull(), F.lit(OUT_OF_RANGE))
    )


def parse_temperature(value: Column) -> Column:
    """The temperature of a reading payload as int, null when the payload is invalid."""
    return temperature_of(second_field(value))


def temperature_of(text: Column) -> Column:
    """The temperature a payload's second field holds, null when it is none."""
    return F.when(is_signed_digits(text), text.try_cast("int"))


def alert_reject_reason(value: Column) -> Column:
    """Why an alert payload is invalid, or null when it parses."""
    second = second_field(value)
    return (
        F.when(value.isNull(), F.lit(NULL_VALUE))
        .when(second.isNull() | (second == ""), F.lit(MISSING_FIELD))
    )


def city_reject_reason(city: Column) -> Column:
    """Why a published city name is unusable (null, or white space around it), or null when it is fine."""
    ends = [F.substring(city, place, 1).isin(list(WHITE_SPACE)) for place in (1, -1)]
    return F.when(city.isNull(), F.lit(NULL_VALUE)).when(ends[0] | ends[1], F.lit(PADDED))


def alert_color(alert_type: Column) -> Column:
    """'green' only for exactly 'clear' (case and white space matter), else 'red'."""
    return F.when(alert_type == F.lit(GREEN_TYPE), F.lit("green")).otherwise(F.lit("red"))


def is_red(alert_type: Column) -> Column:
    """True for every alert type other than exactly 'clear'."""
    return alert_type != F.lit(GREEN_TYPE)


def scale_temperature(celsius: Column, factor: float = FAHRENHEIT_FACTOR) -> Column:
    """``c * factor + 32`` in double precision."""
    return celsius.cast("double") * F.lit(float(factor)) + F.lit(32.0)


def float_average(total: Column, count: Column) -> Column:
    """Single-precision mean: the sum rounded to float, divided by the count, rounded to float.

    Dividing two floats in double precision and rounding once to float gives the
    same value as a float division.
    """
    return (total.cast("float").cast("double") / count.cast("float").cast("double")).cast("float")


def double_average(total: Column, count: Column) -> Column:
    """Mean as a double, null when the count is zero."""
    return F.try_divide(total.cast("double"), count.cast("double"))


def time_window(ts: Column, size: str, advance: str | None = None) -> Column:
    """Epoch-aligned hopping window (``start``, ``end``; end exclusive); tumbling when advance equals size."""
    return F.window(ts, size, advance or size)


def map_values(df, column: str, fn, name: str | None = None):
    """Apply a caller's ``Column -> Column`` function (built-in expressions or a pandas UDF) to one column."""
    return df.withColumn(name or column, fn(F.col(column)))


def hour_start(ts: Column) -> Column:
    """Start of the UTC clock hour holding ``ts`` (epoch-aligned, independent of the session zone)."""
    return F.window(ts, "1 hour").start


def event_order(ts: str = "ts", partition: str = "partition", offset: str = "offset") -> Column:
    """The total event order of records: (ts, partition, offset)."""
    return F.struct(F.col(ts), F.col(partition), F.col(offset))


def plain_decimal(number: Column) -> Column:
    """An integer as plain decimal text: no '+', no leading zeros, '-' for negatives."""
    return number.cast("bigint").cast("string")


def int64_bytes(number: Column) -> Column:
    """A long as 8 big-endian bytes, the wire form of a 64-bit value."""
    return F.unhex(F.lpad(F.hex(number.cast("bigint")), 16, "0"))


def int32_bytes(number: Column) -> Column:
    """An int as 4 big-endian bytes, the wire form of a 32-bit value."""
    return F.unhex(F.substring(F.lpad(F.hex(number.cast("int")), 16, "0"), 9, 8))
