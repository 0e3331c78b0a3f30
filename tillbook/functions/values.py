"""Parse raw text fields into numbers, timestamps and customer IDs.

Spark's casts are too lenient for ingestion: they accept ``1d`` and ``inf`` as numbers and treat
a bare time as a timestamp on the current date. Each parser therefore validates the format first
and returns null for invalid input. The parsers take column names and are written in SQL, because
every job applies them to many columns and Spark builds a SQL expression in a single call.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.sql_text import quote_identifier, sql_string

NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
PLAIN_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP_PATTERN = (
    rf"\A{DATE_PATTERN}(?: [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(?:\.[0-9]{{1,6}})?)?\z"
)

# Placeholders that spreadsheets and DataFrame libraries write for missing values.
NULL_MARKERS = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# An invoice number with this prefix cancels an earlier sale.
CANCELLATION_PREFIX = "C"


def is_finite(column: str) -> Column:
    """Check for a finite value. Spark orders NaN above infinity, so one comparison excludes both."""
    return F.expr(f"abs({quote_identifier(column)}) < double('Infinity')")


def is_integer(column: str) -> Column:
    """Check whether a number is an integer within the signed 64-bit range."""
    value = quote_identifier(column)
    return F.expr(
        f"{value} = rint({value}) AND {value} >= -pow(2, 63) AND {value} < pow(2, 63)"
    )


def is_plain_integer(column: str) -> Column:
    """Check whether text is a 64-bit integer with no decimal point or exponent."""
    text = _string_sql(column)
    fits_bigint = f"octet_length({text}) < 19 OR try_cast({text} AS BIGINT) IS NOT NULL"
    return F.expr(f"{text} RLIKE r'{PLAIN_INTEGER_PATTERN}' AND ({fits_bigint})")


def read_number(column: str) -> Column:
    """Parse decimal or scientific notation as a finite double, allowing surrounding spaces."""
    return F.expr(_number_sql(column))


def read_instant(column: str, formats: Sequence[str] = ()) -> Column:
    """Parse ``yyyy-MM-dd[ HH:mm:ss[.SSSSSS]]`` as a UTC timestamp in any session time zone.

    Falls back to ``formats``, which are Spark datetime patterns without a zone, tried in order.
    """
    text = _string_sql(column)
    zoned_text = f"{text} || if(octet_length({text}) = 10, ' 00:00:00Z', 'Z')"
    # Parsing a zone per row is slow. Constant folding removes that branch in a UTC session.
    timestamp_text = (
        f"if(current_timezone() IN ('UTC', 'Etc/UTC'), {text}, {zoned_text})"
    )
    default_sql = f"if({text} RLIKE r'{TIMESTAMP_PATTERN}', try_cast({timestamp_text} AS TIMESTAMP_LTZ), NULL)"
    return F.coalesce(
        F.expr(default_sql),
        *(parse_timestamp_with_format(column, fmt) for fmt in formats),
    )


def parse_timestamp_with_format(column: str, fmt: str) -> Column:
    """Parse text that fully matches a Spark datetime pattern as a UTC timestamp.

    Spark would accept numbers of any length, so single-letter fields are limited to two digits.
    """

    def token_to_regex(token: re.Match) -> str:
        if token[0] == "yyyy":
            return "(?!0000)[0-9]{4}"
        if token[1] and token[1] in "MdHhms" and len(token[0]) <= 2:
            return f"[0-9]{{{len(token[0])},2}}"
        bracket_patterns = {"[": "(?:", "]": ")?"}
        return (
            ".*?"
            if token[1] or token[0][0] == "'"
            else bracket_patterns.get(token[0], re.escape(token[0]))
        )

    text = F.expr(_string_sql(column))
    pattern = re.sub(r"([A-Za-z])\1*|'[^']*'|.", token_to_regex, fmt)
    parsed = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(f"{fmt}X"))
    return F.when(text.rlike(rf"\A{pattern}\z"), parsed)


def read_customer(column: str) -> Column:
    """Normalize a customer ID: ``300127.0``, ``0300127`` and ``300127.9`` all become ``300127``."""
    value = _number_sql(column)
    bigint_sql = f"string(try_cast({value} AS BIGINT))"
    overflow_sql = f"if({value} IS NULL, NULL, format_string('%.0f', {value}))"
    return F.expr(f"coalesce({bigint_sql}, {overflow_sql})")


def null_if_missing(column: str) -> Column:
    """Replace empty strings and null markers with null, leaving other text unchanged."""
    text = quote_identifier(column)
    markers_sql = ", ".join(map(sql_string, NULL_MARKERS))
    return F.expr(f"if({text} IN ('', {markers_sql}), NULL, {text})")


def is_cancellation(
    column: str = "invoice_no", prefix: str = CANCELLATION_PREFIX
) -> Column:
    """Check for the cancellation prefix. A null invoice number gives false rather than null."""
    return F.col(column).startswith(prefix).eqNullSafe(True)


def _string_sql(column: str) -> str:
    return f"string({quote_identifier(column)})"


def _number_sql(column: str) -> str:
    text = _string_sql(column)
    value = f"if({text} RLIKE r'{NUMBER_PATTERN}', try_cast({text} AS DOUBLE), NULL)"
    # Modulo infinity preserves finite values and turns overflows into NaN without parsing twice.
    return f"nanvl({value} % double('Infinity'), NULL)"
