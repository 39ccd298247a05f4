"""Strict CSV field parsing and type conversion.

Spark's CSV reader assumes one column order for all files and silently repairs malformed quoting.
Exports differ in column order and their malformed lines must be reported, so lines are split with
regular expressions instead. All quantifiers are possessive, which avoids backtracking and stack
growth regardless of field length.
"""

from duecast.functions.expressions import is_in, literal
from duecast.functions.numeric import finite

# Field values that are treated as null.
MISSING_TOKENS = ("", "inf")

_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
_NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_BYTE_ORDER_MARK = r"\A\x{FEFF}"


def strip_byte_order_mark(line: str) -> str:
    """Remove a leading byte-order mark from the line."""
    return f"regexp_replace({line}, {literal(_BYTE_ORDER_MARK)}, '')"


def split_fields(line: str) -> str:
    """Split a line into fields, preserving quotes. The result is null if the quoting is malformed."""
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {line} RLIKE {literal(_LINE_PATTERN)}
            THEN regexp_extract_all(concat({line}, ','), {literal(f"({_FIELD_PATTERN}),")}, 1)
    END"""


def unquote(field: str) -> str:
    """Strip enclosing quotes and unescape doubled quotes in a field from :func:`split_fields`."""
    unescaped = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""if(startswith({field}, '"'), {unescaped}, {field})"""


def null_if_missing(text: str) -> str:
    """Replace missing-value tokens with null."""
    return f"if({is_in(text, MISSING_TOKENS)}, NULL, {text})"


def parse_typed_value(text: str, data_type: str) -> str:
    """Parse text as a ``date``, ``double`` or ``string``. Unparseable values become null."""
    if data_type == "date":
        return f"if({text} RLIKE {literal(_DATE_PATTERN)}, try_cast(substr({text}, 1, 10) AS DATE), NULL)"
    if data_type == "double":
        return f"if({text} RLIKE {literal(_NUMBER_PATTERN)}, {finite(f'try_cast({text} AS DOUBLE)')}, NULL)"
    if data_type == "string":
        return text
    raise ValueError(f"CSV fields can't be read as {data_type}")
