"""SQL expression builders for strict string parsing. Malformed input evaluates to null.

Spark's built-in casts are lenient: they trim whitespace, accept ``2024-1-5`` and parse ``yes`` as true. Each
parser here validates the format with a regex first and leaves only the range check to ``try_cast``.
"""

_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = "[0-9]{2}:[0-9]{2}:[0-9]{2}"


def _cast_if_matches(
    text: str, pattern: str, sql_type: str, value_expr: str | None = None
) -> str:
    return f"IF({text} RLIKE r'\\A(?:{pattern})\\z', try_cast({value_expr or text} AS {sql_type}), NULL)"


def parse_id(text: str) -> str:
    """Parse a non-negative BIGINT ID. ``12.0`` is accepted because exporters write it for integer columns with nulls."""
    return _cast_if_matches(
        text, r"[0-9]+(\.0)?", "BIGINT", f"substring_index({text}, '.', 1)"
    )


def parse_integer(text: str) -> str:
    """Parse digits with an optional minus sign as a BIGINT."""
    return _cast_if_matches(text, "-?[0-9]+", "BIGINT")


def parse_whole_number(text: str) -> str:
    """Like ``parse_integer``, but also accepts a trailing ``.0``."""
    return _cast_if_matches(
        text, r"-?[0-9]+(\.0)?", "BIGINT", f"substring_index({text}, '.', 1)"
    )


def parse_decimal(text: str) -> str:
    """Parse digits with an optional minus sign, fraction and exponent as a DOUBLE."""
    return _cast_if_matches(text, r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?", "DOUBLE")


def parse_boolean(text: str) -> str:
    """Parse ``true`` or ``false``, case-insensitively."""
    return _cast_if_matches(text, "(?i)true|false", "BOOLEAN")


def parse_date(text: str) -> str:
    """Parse a valid ``yyyy-MM-dd`` date in the years 0001 to 9999."""
    return _cast_if_matches(text, _DATE, "DATE")


def parse_timestamp(text: str) -> str:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` timestamp."""
    return _cast_if_matches(text, f"{_DATE} {_TIME}", "TIMESTAMP_NTZ")


def parse_iso_timestamp(text: str) -> str:
    """Like ``parse_timestamp``, but also accepts date-only values, a ``T`` separator and fractional seconds."""
    return _cast_if_matches(text, rf"{_DATE}([ T]{_TIME}(\.[0-9]+)?)?", "TIMESTAMP_NTZ")
