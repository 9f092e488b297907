"""SQL expressions for strict CSV line splitting and field parsing.

Spark's CSV reader does not expose a line's field count, and its casts accept values such as
``1e3``, ``NaN`` or a date without a time. Loads must reject these lines with a reason, so they
read raw lines and apply these expressions.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    TimestampNTZType,
)

_INTEGER_PATTERN = r"\A-?[0-9]+([.]0+)?\z"
_DECIMAL_PATTERN = r"\A-?([0-9]++[.]?[0-9]*+|[.][0-9]++)\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)

# Matches a comma and the following field, up to the next comma outside double quotes.
_NEXT_FIELD_PATTERN = ',((?:[^,"]++|"[^"]*+"?)*+)'


def is_blank_sql(line: str) -> str:
    """Return a SQL predicate matching lines that are empty or contain only spaces."""
    return f"(ltrim({line}) = '')"


def split_fields_sql(line: str) -> str:
    """Return SQL that splits a line into an array of unquoted, untrimmed strings.

    In lines with quotes, delimiters are first replaced with newlines, which cannot occur in a line.
    """
    delimited = f"regexp_replace(concat(',', {line}), '{_NEXT_FIELD_PATTERN}', concat(chr(10), '$1'))"
    quote_aware_split = f"split(substring(replace({delimited}, '\"', ''), 2), chr(10))"
    return f"IF(contains({line}, '\"'), {quote_aware_split}, split({line}, ','))"


def ascii_lower_sql(text: str) -> str:
    """Return SQL that lowercases ASCII headers without loading Unicode case-mapping tables."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def is_plain_decimal_sql(text: str) -> str:
    """Return a SQL predicate matching plain decimals such as ``7``, ``-3.5`` or ``.70``."""
    return f"({text} RLIKE r'{_DECIMAL_PATTERN}')"


def parse_field_sql(text: str, data_type: DataType) -> str:
    """Return SQL that parses a field as ``data_type``; empty or malformed values become null."""
    match data_type:
        case LongType():
            digits = f"substring_index({text}, '.', 1)"
            return f"IF({text} RLIKE r'{_INTEGER_PATTERN}', try_cast({digits} AS BIGINT), NULL)"
        case DoubleType():
            return f"IF({is_plain_decimal_sql(text)}, try_cast({text} AS DOUBLE), NULL)"
        case TimestampNTZType():
            return f"IF({text} RLIKE r'{_TIMESTAMP_PATTERN}', try_cast({text} AS TIMESTAMP_NTZ), NULL)"
        case StringType():
            return f"IF({text} = '', NULL, {text})"
    raise TypeError(f"CSV fields cannot be read as {data_type.simpleString()}")
