"""Split CSV text into records and fields inside the JVM.

Spark's CSV reader applies one column order to all files, while shops reorder, add and omit
columns from one day to the next. These expressions allow parsing each file by its own header.
The dialect is comma-delimited with optional double quotes. Embedded quotes are doubled, and quoted
fields may contain line breaks. Backslashes and spaces are literal, and empty lines are skipped.
A quote is also literal if it appears in the middle of a field or is never closed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.sql_text import quote_identifier

# Possessive quantifiers keep matching linear in time and avoid stack growth on long fields.
_FIELD = r'(?:"[^"]*+")*+[^,\r\n]*+'
_NOT_BYTE_ORDER_MARK = r"(?!\A\x{FEFF})"
_RECORD = rf"(?=[^\r\n]){_NOT_BYTE_ORDER_MARK}{_FIELD}(?:,{_FIELD})*+"
_QUOTE = "'\"'"

# Parser states: where a quote would open a quoted section, in unquoted text, or inside quotes.
FIELD_START, PLAIN, QUOTED = range(3)
_STATE_PREFIXES = {FIELD_START: "", PLAIN: "x", QUOTED: '"'}
# A field whose quotes may still be open at the end of a chunk.
_PARTIAL_FIELD = r'(?:"[^"]*+"?+)*+[^,\r\n]*+'


def records(text: str) -> Column:
    """Extract all records from a CSV text column, without line endings or a byte-order mark."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def extract_record_separators(text: str) -> Column:
    """Extract the text before each record matched by ``records``, and after the last one."""
    return F.split(text, _RECORD)


def split_terminated_records(text: str) -> Column:
    """Split text into newline-terminated records, counting empty lines as records."""
    return F.regexp_extract_all(text, F.lit(rf"({_FIELD}(?:,{_FIELD})*+)\r?\n"), 1)


def chunk_state_transitions(text: str) -> Column:
    """Return a chunk's final ``state`` and ``record_end`` for each initial parser state.

    ``record_end`` is the index of the first unquoted line break, or null if there is none.
    """

    def build_transition(prefix: str) -> Column:
        prefixed = F.concat(F.lit(prefix), text)
        first_record = F.regexp_extract(
            prefixed, rf"\A{_PARTIAL_FIELD}(?:,{_PARTIAL_FIELD})*+[\r\n]", 0
        )
        next_char = F.regexp_extract(
            prefixed, rf'(?s)\A(?:{_PARTIAL_FIELD}[,\r\n])*+(?:"[^"]*+")*+(.?)', 1
        )
        state_by_char = F.create_map(*map(F.lit, ("", FIELD_START, '"', QUOTED)))
        return F.struct(
            F.coalesce(state_by_char[next_char], F.lit(PLAIN)).alias("state"),
            (F.nullifzero(F.length(first_record)) - len(prefix) - 1).alias(
                "record_end"
            ),
        )

    return F.array(*map(build_transition, _STATE_PREFIXES.values()))


def extract_header_record(text: str) -> Column:
    """Extract the header record from a CSV text column, or null if there are no records."""
    return F.regexp_substr(text, F.lit(_RECORD))


def split_fields(record: str) -> Column:
    """Split a column of CSV records into fields, preserving their quotes."""
    record = quote_identifier(record)
    fields_sql = f"regexp_extract_all({record} || ',', r'({_FIELD}),', 1)"
    return F.expr(
        f"if(contains({record}, {_QUOTE}), {fields_sql}, split({record}, ','))"
    )


def unquote_field(field: str) -> Column:
    """Strip the enclosing quotes from a CSV field column and unescape embedded quotes."""
    return F.expr(_unquote_sql(quote_identifier(field)))


def names(header: str) -> Column:
    """Parse column names from a header record column. A null header gives an empty array."""
    fields_sql = (
        f"regexp_extract_all({quote_identifier(header)} || ',', r'({_FIELD}),', 1)"
    )
    return F.expr(
        f"coalesce(transform({fields_sql}, cell -> {_unquote_sql('cell')}), array())"
    )


def quoted(text: str) -> Column:
    """Encode a text column as a quoted CSV field. Null becomes an empty, unquoted field."""
    escaped_sql = f"replace({quote_identifier(text)}, {_QUOTE}, repeat({_QUOTE}, 2))"
    return F.expr(f"coalesce({_QUOTE} || {escaped_sql} || {_QUOTE}, '')")


def _unquote_sql(field: str) -> str:
    is_quoted = f"startswith({field}, {_QUOTE}) AND endswith({field}, {_QUOTE})"
    inner = f"substring({field}, 2, length({field}) - 2)"
    return f"if({is_quoted}, replace({inner}, repeat({_QUOTE}, 2), {_QUOTE}), {field})"
