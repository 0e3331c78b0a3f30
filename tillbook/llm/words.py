"""Tokenize Arrow batches and hash word n-grams without creating a Python object per word."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 1 << 20

_BYTES_PER_ROW = 512
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7f\pL\pM\pN]"
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"
_PUNCTUATION_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: the words of text ``i`` are ``ids[starts[i]:starts[i + 1]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    starts: np.ndarray

    def rows(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def hashes(self) -> list[np.ndarray]:
        """Return the 64-bit word hashes of each text."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)[
            self.ids
        ]
        return [hashes[start:end] for start, end in pairwise(self.starts.tolist())]


def chunk_batches(
    batches: Iterable[pa.RecordBatch], columns: Sequence[str] = ("text",)
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about 1 MB of text to bound the size of derived arrays."""
    for batch in batches:
        lengths = [
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
            for column in columns
        ]
        row_sizes = np.sum(lengths, axis=0, dtype=np.int64) + _BYTES_PER_ROW
        chunk_ids = (np.cumsum(row_sizes) - row_sizes) // CHUNK_BYTES
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    word_offsets = np.concatenate([[0], np.cumsum(is_word)])
    starts = word_offsets[token_lists.offsets.to_numpy()]
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy()[is_word], starts
    )


def normalize_text(texts: pa.Array) -> pa.Array:
    """Lowercase, replace punctuation with spaces and space out characters of unspaced scripts."""
    lowered = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    spacing_pattern = f"({_UNSPACED_SCRIPTS})|{_NON_ASCII_PUNCTUATION}"
    spaced = pc.replace_substring_regex(lowered, spacing_pattern, r" \1 ")
    validity, offsets, data = spaced.buffers()
    cleaned_data = pa.py_buffer(data.to_pybytes().translate(_PUNCTUATION_TO_SPACE))
    return pa.Array.from_buffers(
        spaced.type, len(spaced), [validity, offsets, cleaned_data]
    )


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each word n-gram. Fewer than ``n`` words yield one hash, and empty input yields none."""
    ngram_count = max(len(word_hashes) - n, 0) + 1
    ngram_hashes = word_hashes[:ngram_count].copy()
    for offset in range(1, min(n, len(word_hashes))):
        ngram_hashes *= _HASH_MULTIPLIER
        ngram_hashes += word_hashes[offset : offset + ngram_count]
    return ngram_hashes


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def to_long_list_array(hashes: Sequence[np.ndarray]) -> pa.ListArray:
    """Convert one or more hash arrays to a column of type ``array<long>``."""
    offsets = np.cumsum([0, *map(len, hashes)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(hashes).view(np.int64))
