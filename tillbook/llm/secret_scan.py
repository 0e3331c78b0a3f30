"""Detect credentials with a trigram index, using only Spark SQL functions.

A rule's regex runs only on texts that contain its required trigrams, so adding a rule is cheap.
A rule with no required trigrams runs on every text.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.documents import select_id_and_text, materialize_lookup
from tillbook.llm.trigrams import (
    find_candidates,
    postings,
    build_trigram_query,
    collect_trigrams,
)


class Rule(NamedTuple):
    """A detection rule that finds leftmost, non-overlapping matches of ``pattern``.

    The pattern must not match the empty string. A match whose ``group`` is shorter than
    ``min_length`` is dropped, and its text is not rescanned.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Additional rules based on published credential formats.
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    Rule("github_token", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("bearer", r"Bearer [A-Za-z0-9._~+/-]{20,}=*"),
    Rule("url_password", r"://[^\s:/@]++:[^\s/@]++@"),
)


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """Return distinct postings sorted by trigram. Store them if rules change more than texts."""
    return postings(_with_text_key(docs), "key").distinct().orderBy("trigram")


def scan_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id`` and its ``spans`` of ``(kind, start, end)`` for each row of ``docs``.

    Offsets are zero-based code point positions with an exclusive end. Spans are sorted by start,
    then by rule, and spans from different rules may overlap. Null or empty text has no spans.
    Rows with a null or duplicate id get the spans of their own text.

    ``index`` is a stored ``build_trigram_index(docs)``. If omitted, postings are built on the fly.
    """
    texts = _with_text_key(docs)
    queries = {
        rule.kind: query
        for rule in rules
        if (query := build_trigram_query(rule.pattern))
    }
    texts_to_scan = texts
    if queries:
        is_query_trigram = F.col("trigram").isin(collect_trigrams(queries.values()))
        index = (
            postings(texts, "key") if index is None else index.where(is_query_trigram)
        )
        candidates = find_candidates(index, "key", queries)
        join_type = "inner" if len(queries) == len(rules) else "left"
        texts_to_scan = materialize_lookup(candidates, "key").join_to(texts, join_type)

    match_exprs = [
        F.when(
            (
                F.array_contains("candidate_for", rule.kind)
                if rule.kind in queries
                else F.col("text").rlike(rule.pattern)
            ),
            _extract_matches(rule),
        )
        for rule in rules
    ]
    rule_matches = texts_to_scan.select(
        "key", F.posexplode(F.array(*match_exprs)).alias("rule", "matches")
    )
    matches = rule_matches.select(
        "key", "rule", F.posexplode("matches").alias("number", "match")
    )
    spans = _compute_spans(matches.distinct(), [rule.kind for rule in rules])
    joined = materialize_lookup(spans, "key").join_to(texts.select("key"), "left")
    return joined.select("key.doc_id", F.coalesce("spans", F.array()).alias("spans"))


def _with_text_key(docs: DataFrame) -> DataFrame:
    """Return each ``text`` with a ``key`` that identifies it even if ids are null or duplicated."""
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")
    return select_id_and_text(docs).select(key, "text")


def _extract_matches(rule: Rule) -> Column:
    """Return each match's preceding ``gap``, ``length`` and minimum-length flag (``counts``)."""
    pattern = F.lit(rule.pattern)
    segments = F.arrays_zip(
        F.split("text", pattern).alias("before"),
        F.regexp_extract_all("text", pattern, 0).alias("whole"),
        F.regexp_extract_all("text", pattern, rule.group).alias("value"),
    )
    return F.transform(
        segments,
        lambda segment: F.struct(
            F.length(segment["before"]).alias("gap"),
            F.length(segment["whole"]).alias("length"),
            (F.length(segment["value"]) >= rule.min_length).alias("counts"),
        ),
    )


def _compute_spans(matches: DataFrame, kinds: list[str]) -> DataFrame:
    """Compute spans from a running sum of gaps and lengths, as Spark exposes no match offsets."""
    running_window = Window.partitionBy("key", "rule").orderBy("number")
    end = F.sum(F.col("match.gap") + F.col("match.length")).over(running_window)
    valid_matches = (
        matches.repartition("key").withColumn("end", end).where("match.counts")
    )
    start = (F.col("end") - F.col("match.length")).alias("start")
    span = F.struct(F.get(F.lit(kinds), "rule").alias("kind"), start, "end").alias(
        "span"
    )
    sorted_spans = F.sort_array(F.collect_list(F.struct(start, "rule", span)))
    return valid_matches.groupBy("key").agg(sorted_spans["span"].alias("spans"))
