"""Test token counts against the output of a real unigram tokenizer."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.comparing import assert_same_rows, read_table_rows
from tests.llm.corpus import create_docs_df
from tillbook.llm import queries
from tillbook.llm.token_counts import UnigramTokenCounter, Vocabulary, count_tokens


def build_tokenizer(vocabulary):
    min_score = min(vocabulary.scores.values())
    reserved = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    pieces = [*((piece, min_score) for piece in reserved), *vocabulary.scores.items()]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, vocabulary.byte_fallback))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    return tokenizer


def reference_token_counts(vocabulary, rows):
    tokenizer = build_tokenizer(vocabulary)
    return [(doc_id, len(tokenizer.encode(text or ""))) for doc_id, text in rows]


def reference_comparison_counts(vocabulary, rows):
    model = SentencePieceProcessor(model_proto=vocabulary.model)
    counts = zip(reference_token_counts(vocabulary, rows), rows)
    return [(*unigram, len(model.encode(text or ""))) for unigram, (_, text) in counts]


@pytest.fixture(scope="module")
def public_vocabulary():
    return Vocabulary.read(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    )


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_matches_tokenizer_on_ties_and_unknown_characters(byte_fallback):
    rng = random.Random(0)
    for _ in range(150):
        pieces = ["".join(rng.choices("▁abé", k=rng.randint(1, 4))) for _ in range(30)]
        scale = rng.choice([1.0, 0.1])
        scores = {piece: -scale * (len(piece) + rng.randint(0, 1)) for piece in pieces}
        vocabulary = Vocabulary(scores, byte_fallback)
        rows = [(n, "".join(rng.choices("aaabbbéé ▁\n😀", k=n))) for n in range(40)]
        counter = UnigramTokenCounter(vocabulary)
        counts = [(n, counter.count(text)) for n, text in rows]
        assert counts == reference_token_counts(vocabulary, rows)


def test_tie_break_prefers_longer_last_piece_over_fewer_tokens():
    scores = {"▁": -1.0, "a": -1.0, "bc": -1.0, "▁ab": -2.0, "c": -1.0, "b": -9.0}
    assert UnigramTokenCounter(Vocabulary(scores, True)).count("abc") == 3


def test_handles_edge_case_rows(spark, public_vocabulary):
    texts = [
        None,
        "",
        " ",
        "  two  spaces ",
        "tab\tand\nline",
        "漢字 😀 \x00",
        "unbroken" * 30_000,
    ]
    rows = [*enumerate(texts), (None, "no id"), (None, "no id")]
    actual = count_tokens(create_docs_df(spark, rows), public_vocabulary, compare=True)
    assert_same_rows(actual, reference_comparison_counts(public_vocabulary, rows))
    assert count_tokens(create_docs_df(spark, []), public_vocabulary).collect() == []


def test_query_matches_tokenizer(spark, small_dir, public_vocabulary):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(small_dir, "documents")
    ]
    actual = queries.document_tokens(spark, small_dir)
    assert_same_rows(actual, reference_comparison_counts(public_vocabulary, rows))


def test_read_accepts_only_unigram_tokenizer_files(tmp_path):
    path = str(tmp_path / "tokenizer.json")
    build_tokenizer(Vocabulary({"▁a": -1.5}, True)).save(path)
    assert Vocabulary.read(path).scores["▁a"] == -1.5
    Tokenizer(models.BPE()).save(path)
    with pytest.raises(ValueError, match="scored pieces"):
        Vocabulary.read(path)
