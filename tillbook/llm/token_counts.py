"""Count the tokens of a unigram tokenizer without materializing them.

Aho-Corasick finds every vocabulary piece in a word, and a Viterbi pass tracks only the best score
and its token count at each position. No backtracking is needed.
"""

import heapq
import json
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from math import inf
from operator import itemgetter
from pathlib import Path

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from tillbook.llm.documents import select_id_and_text
from tillbook.llm.words import chunk_batches

WORD_BOUNDARY_MARKER = "▁"

# An unknown character scores this much below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0
_MAX_CACHED_WORDS = 400_000
_MAX_CACHED_WORD_LENGTH = 40
_SINGLE_SPACE = re.compile(
    f" (?<=[^ {WORD_BOUNDARY_MARKER}] )(?=[^ {WORD_BOUNDARY_MARKER}])"
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer vocabulary, with ``scores`` for the pieces that can match input text.

    With ``byte_fallback``, an unknown character counts as one token per UTF-8 byte. Otherwise,
    consecutive unknown characters count as one token. ``model`` is the serialized SentencePiece
    model that the pieces come from, if any.
    """

    scores: dict[str, float]
    byte_fallback: bool
    model: bytes | None = None

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """A local unigram ``tokenizer.json``, or the pieces and scores of a SentencePiece model."""
        if path.endswith(".json"):
            model = json.loads(Path(path).read_bytes())["model"]
            if model.get("type") != "Unigram":
                raise ValueError(f"{path} has no scored pieces")
            return cls(dict(model["vocab"]), model.get("byte_fallback", False))
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_unknown,
            model.is_control,
            model.is_unused,
            model.is_byte,
        )
        ids = range(model.get_piece_size())
        regular_ids = [i for i in ids if not any(check(i) for check in special_checks)]
        scores = {model.id_to_piece(i): model.get_score(i) for i in regular_ids}
        return cls(scores, any(map(model.is_byte, ids)), model.serialized_model_proto())


class UnigramTokenCounter:
    """Counts the tokens in the highest-scoring segmentation of each word of a text."""

    def __init__(self, vocabulary: Vocabulary):
        self._words = _TokenCountCache(
            lambda word: self._viterbi(WORD_BOUNDARY_MARKER + word)
        )
        self._byte_fallback = vocabulary.byte_fallback
        self._unknown_score = min(vocabulary.scores.values()) - _UNKNOWN_PENALTY
        self._alphabet = {piece for piece in vocabulary.scores if len(piece) == 1}
        self._automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1))
        self._automaton.make_automaton()

    def count(self, text: str) -> int:
        """Count tokens, treating each space and the start of the text as a word boundary."""
        if not text:
            return 0
        return self._words.total(
            text.replace(WORD_BOUNDARY_MARKER, " ").removeprefix(" ").split(" ")
        )

    def _viterbi(self, word: str) -> int:
        """Return the token count of the best segmentation of ``word``.

        Entry i describes the best path ending at character i; the last entry is the empty path.
        Matches are ordered by end position, longest first, and only a strictly higher score
        replaces an entry. Ties therefore go to the longer final piece, as in the tokenizer.
        """
        matches = self._automaton.iter(word)
        if not self._alphabet.issuperset(word):
            matches = heapq.merge(matches, self._unknowns(word), key=itemgetter(0))
        scores = [-inf] * len(word) + [0.0]
        counts = [0] * len(scores)
        last_unknown = None
        for end, (length, score, num_tokens) in matches:
            score += scores[end - length]
            if score > scores[end]:
                if num_tokens is None:
                    num_tokens = int(last_unknown != end - 1)
                    last_unknown = end
                scores[end] = score
                counts[end] = counts[end - length] + num_tokens
        return counts[-2]

    def _unknowns(self, word: str) -> Iterator[tuple]:
        """Yield a match per unknown character. A None token count merges adjacent unknowns."""
        for end, character in enumerate(word):
            if character not in self._alphabet:
                num_tokens = len(character.encode()) if self._byte_fallback else None
                yield end, (1, self._unknown_score, num_tokens)


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, compare: bool = False
) -> DataFrame:
    """Return ``doc_id`` and the full text's ``n_tokens`` for each row of ``docs``.

    Text is not normalized, and no special tokens are added. Null or empty text has 0 tokens.
    ``compare`` adds ``n_model_tokens``, the count from the vocabulary's SentencePiece model.
    The counts can differ if the model normalizes text or uses BPE merges instead of piece scores.
    """
    if compare and vocabulary.model is None:
        raise ValueError(
            "only a vocabulary from a SentencePiece model can be compared with it"
        )
    count_cols = ["n_tokens", "n_model_tokens"] if compare else ["n_tokens"]

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = [UnigramTokenCounter(vocabulary).count]
        if compare:
            counters.append(_make_model_counter(vocabulary.model))
        for chunk in chunk_batches(batches):
            texts = chunk["text"].to_pylist()
            counts = [pa.array(map(counter, texts), pa.int64()) for counter in counters]
            yield pa.record_batch([chunk["doc_id"], *counts], ["doc_id", *count_cols])

    schema = ", ".join(f"{name} long" for name in ["doc_id", *count_cols])
    return select_id_and_text(docs).mapInArrow(count, schema)


class _TokenCountCache(dict):
    """A bounded cache of token counts per word, cleared when full."""

    def __init__(self, count: Callable[[str], int]):
        self._count = count

    def total(self, words: Iterable[str]) -> int:
        return sum(map(self.__getitem__, words))

    def __missing__(self, word: str) -> int:
        num_tokens = self._count(word)
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = num_tokens
        return num_tokens


def _make_model_counter(serialized_model: bytes) -> Callable[[str], int]:
    """Build a cached token counter for a SentencePiece model.

    Splitting on single spaces is safe: no piece spans one, and the model prepends one to its input.
    """
    model = sentencepiece.SentencePieceProcessor(model_proto=serialized_model)
    cache = _TokenCountCache(lambda word: len(model.encode(word)))
    return lambda text: cache.total(_SINGLE_SPACE.split(text))
