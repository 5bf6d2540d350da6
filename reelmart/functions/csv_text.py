"""Column expressions for validating and parsing RFC 4180 CSV text.

``from_csv`` reads a single record, tolerates stray quotes and cannot distinguish missing fields from extra ones,
so it cannot validate a delivery. The patterns below use possessive quantifiers: they never backtrack beyond one
field, and their stack usage does not grow with the length of the text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    explode_outer,
    expr,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    substr,
    when,
)

_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
_UNQUOTED_FIELD = r'(?:[^",\r\n]++|\r(?!\n))*+'
_FIELD_END = r"(?=,|\r?\n|\z)"
_WELL_QUOTED = rf'\A(?:[^"]++|(?<![^,\n]){_QUOTED_FIELD}{_FIELD_END})*+\z'
_RECORD = r'(?:"[^"]*+"|[^"\r\n]++|\r(?!\n))++'
_FIELD_AND_COMMA = rf"({_QUOTED_FIELD}|[^,]*+),"


def _integer_range_pattern(limit: int) -> str:
    """Build a regex for the integers 0 to ``limit``: those with fewer digits or a lower digit, and ``limit`` itself."""
    digits = str(limit)
    last = len(digits) - 1
    lower = [
        rf"{digits[:i]}[0-{int(digit) - 1}]\d{{{last - i}}}"
        for i, digit in enumerate(digits)
        if digit != "0"
    ]
    leading_zeros = r"(?:0(?=\d))*+"
    return leading_zeros + "(?:" + "|".join([rf"\d{{1,{last}}}", *lower, digits]) + ")"


_DECIMAL = r"[+-]?+(?:\d++(?:\.\d*+)?+|\.\d++)"
_MONTH_AND_DAY = r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_LEAP_YEAR = r"\d\d(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00"
_VALID_DATE = rf"(?!0000)(?:\d{{4}}-(?:{_MONTH_AND_DAY})|(?:{_LEAP_YEAR})-02-29)"

# Patterns matching exactly the values allowed in a delivery, by data type.
_PLAIN_VALUE_PATTERNS = {
    "bigint": rf"\+?+{_integer_range_pattern(2**63 - 1)}|-{_integer_range_pattern(2**63)}",
    "double": _DECIMAL,
    "timestamp_ntz": rf"{_VALID_DATE} (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{{1,6}})?",
}

# Formats used by database exports, which also include exponents, NaN, infinity and ISO 8601 UTC timestamps.
_EXPORTED_VALUE_PATTERNS = {
    "bigint": r"[+-]?+\d++",
    "double": rf"{_DECIMAL}(?:[eE][+-]?+\d++)?+|(?i:nan|[+-]?inf(?:inity)?)",
    "timestamp_ntz": r"\d{4}-\d\d?-\d\d?(?:[ T]\d\d?:\d\d(?::\d\d(?:\.\d{1,6})?(?:Z| UTC)?)?)?",
}


def strip_bom(text: Column) -> Column:
    """Remove a leading byte order mark, if present."""
    return when(text.startswith("\ufeff"), substr(text, lit(2))).otherwise(text)


def is_well_quoted(text: Column) -> Column:
    """Check that every double quote is closed and encloses a whole field."""
    return text.rlike(_WELL_QUOTED)


def matches_schema(text: Column, data_types: Sequence[str]) -> Column:
    """Check that a whole file is correctly quoted and its records after any header hold plain ``data_types`` values.

    Any field may be empty, and trailing fields may be missing.
    """
    any_field = _field_pattern("string")
    record_pattern = _field_pattern(data_types[-1])
    for data_type in reversed(data_types[:-1]):
        record_pattern = f"{_field_pattern(data_type)}(?:,{record_pattern})?+"
    return text.rlike(
        rf"\A(?:\r?\n)*+{any_field}(?:,{any_field})*+(?:\r?\n{record_pattern})*+\z"
    )


def has_unbalanced_quotes(line: Column) -> Column:
    """Check whether a line contains an odd number of double quotes."""
    return line.contains('"') & (
        (octet_length(line) - octet_length(replace(line, lit('"')))) % 2 == 1
    )


def split_records(text: Column) -> Column:
    """Split correctly quoted text into an array of non-empty records, preserving line breaks inside quotes."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def fields(record: Column) -> Column:
    """Split a record into an array of raw fields, with their quoting intact."""
    quote_aware_split = regexp_extract_all(
        concat(record, lit(",")), lit(_FIELD_AND_COMMA), 1
    )
    return when(record.contains('"'), quote_aware_split).otherwise(split(record, ","))


def split_fields_once(record: Column) -> Column:
    """Wrap :func:`fields` in a generator to block predicate pushdown, which would evaluate the split again."""
    return explode_outer(array(fields(record)))


def unquote_field(field_sql: str) -> Column:
    """Strip the enclosing quotes and unescape doubled quotes in a raw field, given as a SQL expression."""
    inner_sql = f"substr({field_sql}, 2, length({field_sql}) - 2)"
    return expr(
        f"""if(startswith({field_sql}, '"'), replace({inner_sql}, '""', '"'), {field_sql})"""
    )


def cast_field(field: Column, data_type: str) -> Column:
    """Cast a validated field to ``data_type``. An empty field becomes null."""
    return when(field != "", field.try_cast(data_type))


def is_unparsable(field: Column, data_type: str) -> Column:
    """Flag non-empty exported fields that are invalid for ``data_type``. A cast alone would accept ``4d``."""
    matches_format = field.rlike(rf"\A(?:{_EXPORTED_VALUE_PATTERNS[data_type]})\z")
    return (field != "") & ~(matches_format & field.try_cast(data_type).isNotNull())


def _field_pattern(data_type: str) -> str:
    """Build a regex for one complete field of ``data_type``, which may be quoted or empty."""
    if data_type == "string":
        return f"(?>{_QUOTED_FIELD}|{_UNQUOTED_FIELD})"
    value_pattern = _PLAIN_VALUE_PATTERNS[data_type]
    return f'(?>(?:{value_pattern}|"(?:{value_pattern})?"|){_FIELD_END})'
