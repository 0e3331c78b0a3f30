"""Detect and redact personally identifiable information (PII).

A regex finds candidate spans, a checksum or range check validates them, and context words raise or
lower their scores. Arrow's linear-time regex engine prefilters the texts, so only those with a
match are processed in Python.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillbook.llm.documents import select_id_and_text

MIN_SCORE = 0.5

_CONTEXT_CHARACTERS = 48
_CONTEXT_BONUS = 0.3
_NEGATIVE_CONTEXT_PENALTY = 0.2
# Context words that suggest a number is not personal data.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "build invoice isbn order release serial sku tracking version".split()
)
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "score": pa.float64(),
        }
    )
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


class Recognizer(NamedTuple):
    """Finds leftmost, non-overlapping matches of ``pattern`` and drops those that fail validation.

    ``confirm`` returns the length of a match's valid prefix, or 0 if there is none. ``(*SKIP)`` in
    a pattern prevents a long non-matching run from being retried at every character.
    """

    kind: str
    pattern: str
    confirm: Callable[[str], int]
    score: float
    cues: str

    def spans(self, text: str) -> Iterator[Span]:
        for match in regex.finditer(self.pattern, text, regex.ASCII):
            if length := self.confirm(match[0]):
                start, end = match.start(), match.start() + length
                yield Span(
                    self.kind,
                    start,
                    end,
                    self._score(_get_context_words(text, start, end)),
                )

    def _score(self, context_words: set[str]) -> float:
        bonus = _CONTEXT_BONUS * (not context_words.isdisjoint(self.cues.split()))
        penalty = _NEGATIVE_CONTEXT_PENALTY * (
            not context_words.isdisjoint(_NEGATIVE_CONTEXT_WORDS)
        )
        return round(min(self.score + bonus - penalty, 1.0), 6)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def _make_digit_validator(
    min_digits: int, max_digits: int, is_valid: Callable[[str], bool] = bool
) -> Callable[[str], int]:
    def validate(match: str) -> int:
        digits = "".join(filter(str.isdigit, match))
        return (
            len(match)
            if min_digits <= len(digits) <= max_digits and is_valid(digits)
            else 0
        )

    return validate


def _validate_ip_address(match: str) -> int:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return (
        len(match)
        if all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
        else 0
    )


def _validate_iban(match: str) -> int:
    """Return the length of the valid IBAN at the start of ``match``, or 0 if there is none.

    The pattern may also capture trailing words, so shorter prefixes are tried too.
    """
    while len(compact := match.replace(" ", "")) >= 15:
        if len(compact) <= 34 and passes_mod_97(compact):
            return len(match)
        match = match.rpartition(" ")[0]
    return 0


def _is_valid_ssn(digits: str) -> bool:
    area = int(digits[:3])
    group = int(digits[3:5])
    serial = int(digits[5:])
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


_DIGIT_RUN = r"[0-9](?:[\x20-]?[0-9])+"
_CARD_CONTEXT_WORDS = (
    "amex card carte credit debit karte kreditkarte mastercard tarjeta visa"
)
_PHONE_CONTEXT_WORDS = (
    "call cell fax mobile phone tel telefon telephone teléfono téléphone"
)

# These scores are high enough that the context penalty never takes them below MIN_SCORE.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        len,
        0.9,
        "contact correo courriel email mail",
    ),
    Recognizer(
        "ip",
        r"[0-9]+(*SKIP)(?:\.[0-9]+){3}",
        _validate_ip_address,
        0.7,
        "address client host ip",
    ),
    Recognizer(
        "card",
        _DIGIT_RUN,
        _make_digit_validator(16, 19, passes_luhn),
        0.8,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _make_digit_validator(8, 15),
        0.7,
        _PHONE_CONTEXT_WORDS,
    ),
)

# Except for IBAN, the additional recognizers need a context word to reach MIN_SCORE.
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}\b",
        _validate_iban,
        0.9,
        "account bank iban konto",
    ),
    Recognizer(
        "short_card",
        _DIGIT_RUN,
        _make_digit_validator(13, 15, passes_luhn),
        0.3,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        _make_digit_validator(9, 9, _is_valid_ssn),
        0.3,
        "social ssn",
    ),
    Recognizer(
        "local_phone",
        r"(?:\([0-9]{3}\) ?|\b[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        len,
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
)


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` of ``(kind, start, end, score)`` for each row of ``docs``.

    Offsets are 0-based code point positions with an exclusive end. Spans are ordered by recognizer,
    then by start, and spans of different kinds may overlap. A null or empty text has no spans.
    """

    @F.arrow_udf(from_arrow_type(_SPANS_TYPE))
    def find_spans(texts: pa.Array) -> pa.Array:
        spans_by_row = _find_spans_by_row(texts, recognizers, min_score)
        return pa.array(
            [spans_by_row.get(row, []) for row in range(len(texts))], _SPANS_TYPE
        )

    return select_id_and_text(docs).select("doc_id", find_spans("text").alias("spans"))


def redact_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``.

    All rows and columns are preserved. Overlapping spans are merged into one placeholder, named
    after the first span. Other text is unchanged, and nulls stay null. If an ``n_chars`` column
    exists, it is recomputed for redacted texts.
    """

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        redacted = [None] * len(texts)
        for row, spans in _find_spans_by_row(texts, recognizers, min_score).items():
            redacted[row] = _mask_spans(texts[row].as_py(), spans)
        return pa.array(redacted, pa.string())

    text = F.col("text").cast("string")
    redacted = redact(F.make_valid_utf8(text))
    column_updates = {"text": F.coalesce(redacted, text)}
    if "n_chars" in docs.columns:
        column_updates["n_chars"] = F.coalesce(F.length(redacted), "n_chars")
    return docs.withColumns(column_updates)


def _find_spans_by_row(
    texts: pa.Array, recognizers: Sequence[Recognizer], min_score: float
) -> dict[int, list[Span]]:
    spans_by_row: dict[int, list[Span]] = {}
    for recognizer in recognizers:
        has_match = pc.match_substring_regex(
            texts, recognizer.pattern.replace("(*SKIP)", "")
        )
        for row in pc.indices_nonzero(has_match).to_pylist():
            for span in recognizer.spans(texts[row].as_py()):
                if span.score >= min_score:
                    spans_by_row.setdefault(row, []).append(span)
    return spans_by_row


def _get_context_words(text: str, start: int, end: int) -> set[str]:
    before = text[max(0, start - _CONTEXT_CHARACTERS) : start]
    after = text[end : end + _CONTEXT_CHARACTERS]
    return set(regex.findall(r"\p{L}+", f"{before} {after}".lower()))


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
