"""Build a trigram inverted index and translate regular expressions into Boolean queries on it.

This follows Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are three
bytes of lower-cased text, so one index serves patterns of either case.
"""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_
from re import _parser as syntax
from re import error as PatternError
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_EXACT_STRINGS = 16
_MASK_BITS = 63


class TrigramQuery(NamedTuple):
    """An AND (if ``needs_all``) or an OR of ``parts``, which are trigrams or subqueries."""

    needs_all: bool
    parts: frozenset

    def trigrams(self) -> set[str]:
        nested = [
            {part} if isinstance(part, str) else part.trigrams() for part in self.parts
        ]
        return set().union(*nested)

    def holds(self, has_trigram: Mapping):
        """Evaluate the query, given a mapping from each trigram to a Boolean or Boolean column."""
        results = [
            has_trigram[part] if isinstance(part, str) else part.holds(has_trigram)
            for part in self.parts
        ]
        return reduce(and_ if self.needs_all else or_, results)


def build_trigram_query(pattern: str) -> TrigramQuery | None:
    """Return a query that every matching text satisfies, or None if no trigram is required.

    Also returns None for Java-only regex syntax, such as nested character classes.
    """
    if _may_have_nested_classes(pattern):
        return None
    try:
        return _to_query(*_analyze_sequence(syntax.parse(pattern)))
    except PatternError:
        return None


def collect_trigrams(queries: Iterable[TrigramQuery]) -> list[str]:
    """Return the sorted, distinct trigrams referenced by the queries."""
    return sorted(set().union(*(query.trigrams() for query in queries)))


def postings(texts: DataFrame, key_col: str) -> DataFrame:
    """Return a posting of ``trigram`` and ``key_col`` for every position in every ``text``."""
    lowered = texts.select(key_col, F.lower("text").cast("binary").alias("bytes"))
    positions = F.sequence(F.lit(1), F.greatest(F.length("bytes") - 2, F.lit(1)))
    trigram = F.substring("bytes", F.col("place"), 3).cast("string")
    return lowered.withColumn("place", F.explode(positions)).select(
        trigram.alias("trigram"), key_col
    )


def find_candidates(
    index: DataFrame, key_col: str, queries: Mapping[str, TrigramQuery]
) -> DataFrame:
    """Return each key that satisfies a query, with the matching query names in ``candidate_for``.

    Only postings for the queries' trigrams are kept. They are intersected as bit masks, which are
    aggregated before the shuffle, so a trigram present in every text does not become a hot key.
    """
    query_trigrams = collect_trigrams(queries.values())
    bit_positions = {
        trigram: divmod(i, _MASK_BITS) for i, trigram in enumerate(query_trigrams)
    }
    entries = [
        F.struct(F.lit(trigram), F.lit(mask), F.lit(1 << bit).cast("long"))
        for trigram, (mask, bit) in bit_positions.items()
    ]
    one_row = index.sparkSession.range(1, numPartitions=1)
    bit_lookup = one_row.select(F.inline(F.array(*entries))).toDF(
        "trigram", "mask", "bit"
    )
    masks = [
        F.bit_or(F.when(F.col("mask") == mask, F.col("bit")).otherwise(0)).alias(
            f"mask_{mask}"
        )
        for mask in range(bit_positions[query_trigrams[-1]][0] + 1)
    ]
    has_trigram = {
        trigram: F.col(f"mask_{mask}").bitwiseAND(1 << bit) != 0
        for trigram, (mask, bit) in bit_positions.items()
    }
    matched_names = F.array(
        *(F.when(query.holds(has_trigram), name) for name, query in queries.items())
    )
    return (
        index.join(F.broadcast(bit_lookup), "trigram")
        .groupBy(key_col)
        .agg(*masks)
        .select(key_col, F.array_compact(matched_names).alias("candidate_for"))
        .where(F.size("candidate_for") > 0)
    )


def _may_have_nested_classes(pattern: str) -> bool:
    return "&&" in pattern or any(
        segment.count("[") > 1 for segment in pattern.split("]")
    )


# Each regex node is summarized as either a small set of exact strings or a trigram query.
def _analyze_sequence(nodes: Iterable) -> tuple[set[str] | None, TrigramQuery | None]:
    current_strings, conjuncts = {""}, []
    for exact_strings, query in (_analyze_node(*node) for node in nodes):
        if (
            exact_strings
            and len(current_strings) * len(exact_strings) <= _MAX_EXACT_STRINGS
        ):
            current_strings = {
                prefix + suffix
                for prefix in current_strings
                for suffix in exact_strings
            }
        else:
            conjuncts += [_to_query(current_strings, None), query]
            current_strings = exact_strings or {""}
    return (
        (None, _and_query([*conjuncts, _to_query(current_strings, None)]))
        if conjuncts
        else (current_strings, None)
    )


def _analyze_node(opcode, value) -> tuple[set[str] | None, TrigramQuery | None]:
    if opcode is syntax.LITERAL and value < 128:
        return {chr(value).lower()}, None
    if opcode is syntax.RANGE and value[1] - value[0] < _MAX_EXACT_STRINGS:
        return _analyze_alternation(
            [
                _analyze_node(syntax.LITERAL, code)
                for code in range(value[0], value[1] + 1)
            ]
        )
    if opcode is syntax.IN:
        return _analyze_alternation([_analyze_node(*member) for member in value])
    if opcode is syntax.BRANCH:
        return _analyze_alternation([_analyze_sequence(branch) for branch in value[1]])
    if opcode is syntax.SUBPATTERN:
        return _analyze_sequence(value[-1])
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_repeats, max_repeats, body = value
        if min_repeats:
            return None, _to_query(*_analyze_sequence([*body] * min(min_repeats, 3)))
        if max_repeats == 1:
            return _analyze_alternation([({""}, None), _analyze_sequence(body)])
    return None, None


def _analyze_alternation(branches: list) -> tuple[set[str] | None, TrigramQuery | None]:
    if all(exact_strings for exact_strings, _ in branches):
        return set().union(*(exact_strings for exact_strings, _ in branches)), None
    return None, _or_query([_to_query(*branch) for branch in branches])


def _to_query(
    exact_strings: set[str] | None, query: TrigramQuery | None
) -> TrigramQuery | None:
    if exact_strings is None:
        return query
    return _or_query(
        [
            _and_query([text[i : i + 3] for i in range(len(text) - 2)])
            for text in exact_strings
        ]
    )


def _and_query(parts: list) -> TrigramQuery | None:
    conjuncts = frozenset(filter(None, parts))
    return TrigramQuery(True, conjuncts) if conjuncts else None


def _or_query(parts: list) -> TrigramQuery | None:
    return TrigramQuery(False, frozenset(parts)) if all(parts) else None
