"""Request body parsing matches a strict JSON parser."""

import json
from random import Random

from pyspark.sql import functions as F

from tests.comparing import collect_rows
from tillbook.functions.requests import parse_json_members, get_last_member

# Synthetic seed inputs that the fuzz test mutates.
REQUEST_BODIES = (
    '{"date": "2010-12-01"}',
    '{"a": [1, -2.5e3, {"date": true}], "date": "x", "date": "2010-12-01", "b": null}',
    ' {"d\\u0061te":"2010-12-01","text":"a\\n\\"b\\\\"} ',
)
FUZZ_FRAGMENTS = ("", *"{}[],:'/.+-0eu \t\n\0\\", '"')


def reference_request_outcome(body: str) -> bool | None:
    """Return whether the body requests 2010-12-01, or None if the request is invalid."""
    try:
        payload = json.loads(body)
    except ValueError:
        return None
    has_date = isinstance(payload, dict) and "date" in payload
    return payload["date"] == "2010-12-01" if has_date else None


def test_fuzzed_bodies_match_reference_parser(spark):
    rng, bodies = Random(14), list(REQUEST_BODIES)
    for _ in range(20_000):
        body = rng.choice(rng.choice((REQUEST_BODIES, bodies)))
        offset = rng.randrange(len(body) + 1)
        fragment = rng.choice(FUZZ_FRAGMENTS)
        bodies.append(body[:offset] + fragment + body[offset + rng.randrange(2) :])
    date_member = get_last_member(parse_json_members(F.col("body")), "date")
    actual_df = spark.createDataFrame(
        [(body,) for body in bodies], "body string"
    ).select(
        "body",
        F.when(date_member.isNotNull(), date_member["value"].eqNullSafe("2010-12-01")),
    )
    assert [
        (body, value)
        for body, value in collect_rows(actual_df)
        if value != reference_request_outcome(body)
    ] == []
