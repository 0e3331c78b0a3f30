"""Parse the JSON bodies of load requests."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_members(body: Column) -> Column:
    """Parse a JSON object into its ordered top-level key-value pairs, or null for other input.

    Spark's parser ignores anything after the first value. To detect trailing content, the body is
    wrapped in an array and followed by a sentinel built from its own hash, which it cannot contain.
    The sentinel is the second of two elements only if the body is exactly one value.
    """
    sentinel = F.sha2(body, 256)
    wrapped = F.concat(F.lit("["), body, F.lit(',{"'), sentinel, F.lit('":0}]'))
    parsed = F.from_json(wrapped, "array<map<string, string>>", _STRICT_JSON_OPTIONS)
    is_single_value = (F.array_size(parsed) == 2) & F.get(parsed, 1)[
        sentinel
    ].isNotNull()
    return F.when(is_single_value, F.map_entries(F.get(parsed, 0)))


def get_last_member(members: Column, key: str) -> Column:
    """Return the last member matching ``key`` as a ``key``/``value`` struct, or null if absent."""
    return F.try_element_at(
        F.filter(members, lambda member: member["key"] == key), F.lit(-1)
    )
