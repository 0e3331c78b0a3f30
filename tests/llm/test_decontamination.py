"""Tests for detecting exact and edited benchmark items without flagging clean documents."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows, read_table_rows
from tests.llm.corpus import (
    collect_by_doc_id,
    create_docs_df,
    replace_random_words,
    random_text,
    words,
)
from tillbook.llm import decontamination, queries

ITEM_SCHEMA = "item_id long, text string"


def reference_alignment_score(item, passage):
    score_matrix = [[0] * (len(passage) + 1)]
    for item_word in item:
        prev_row, row = score_matrix[-1], [0]
        for n, passage_word in enumerate(passage):
            diagonal_score = prev_row[n] + (2 if item_word == passage_word else -1)
            row.append(max(0, diagonal_score, prev_row[n + 1] - 1, row[n] - 1))
        score_matrix.append(row)
    return max(map(max, score_matrix))


def within(text, seed):
    return f"{random_text(seed, 80)} {text} {random_text(seed + 1, 80)}"


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(0, 3)), st.lists(st.integers(0, 3)))
def test_smith_waterman_matches_reference(item, passage):
    score, end = decontamination.smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[:end])
    )


@pytest.mark.usefixtures("either_join")
def test_edited_item_scores_match_full_document_alignment(spark):
    item = words(1, 40)
    leaked_texts = [
        " ".join(item),
        replace_random_words(" ".join(item), 1, 4),
        replace_random_words(" ".join(item), 2, 11),
        " ".join(word for n, word in enumerate(item) if n % 6),
        " ".join(f"{word} um" if n % 5 == 0 else word for n, word in enumerate(item)),
        " ".join(item[20:] + item[:20]),
        " ".join(item[10:23]),
    ]
    clean_texts = [" ".join(item[10:22]), " ".join(reversed(item)), ""]
    rows = [
        (n, within(text, 10 * n + 10))
        for n, text in enumerate(leaked_texts + clean_texts)
    ]
    items = create_docs_df(
        spark, [(7, " ".join(item)), (8, random_text(2, 30))], ITEM_SCHEMA
    )
    matches_df = decontamination.find_benchmark_matches(
        create_docs_df(spark, rows), items
    )
    scores = [
        reference_alignment_score(item, text.split())
        for _, text in rows[: len(leaked_texts)]
    ]
    expected = [(n, 7, score, score / 80) for n, score in enumerate(scores)]
    assert_same_rows(matches_df.drop("end_word", "text_hash"), expected)


def test_handles_edge_case_rows_and_item_present_in_most_documents(spark):
    item = random_text(1, 20)
    null_id_item = random_text(2, 20)
    items = [
        (5, item),
        (5, item),
        (4, item),
        (None, null_id_item),
        (6, None),
        (7, ""),
        (8, "so short"),
    ]
    rows = [(n, within(item, n + 10)) for n in range(50)]
    rows += [
        (50, item.upper().replace(" ", "!! “")),
        (51, f"{random_text(3, 200_000)} {item}"),
        (None, null_id_item),
        (52, None),
        (53, ""),
        (54, "not so short at all"),
        (55, "So short."),
        rows[0],
    ]
    docs = create_docs_df(spark, rows)
    items = create_docs_df(spark, items, ITEM_SCHEMA)
    flags_df = decontamination.flag_contaminated(
        docs, decontamination.find_benchmark_matches(docs, items)
    )
    expected = [(n, True, 2, 4, 1.0) for n in [*range(52), 0]]
    expected += [(None, True, 1, None, 1.0), (55, True, 1, 8, 1.0)]
    assert_same_rows(
        flags_df, expected + [(n, False, 0, None, 0.0) for n in (52, 53, 54)]
    )
    clean_df = decontamination.drop_contaminated(docs, items)
    assert_same_rows(clean_df, docs.where("doc_id IN (52, 53, 54)"))


@pytest.mark.usefixtures("either_join")
def test_keeps_clean_document_sharing_id_with_contaminated_document(spark):
    item = random_text(1, 20)
    clean_rows = [(1, random_text(2, 50)), (None, random_text(3, 50)), (None, None)]
    docs = create_docs_df(
        spark, [(1, within(item, 10)), (None, within(item, 20)), *clean_rows]
    )
    items = create_docs_df(spark, [(7, item)], ITEM_SCHEMA)
    flags_df = decontamination.flag_contaminated(
        docs, decontamination.find_benchmark_matches(docs, items)
    )
    expected = [(1, True), (None, True), *((doc_id, False) for doc_id, _ in clean_rows)]
    assert_same_rows(flags_df.select("doc_id", "contaminated"), expected)
    assert_same_rows(
        decontamination.drop_contaminated(docs, items),
        create_docs_df(spark, clean_rows),
    )


def test_detects_partial_item_regardless_of_document_frequency(spark):
    rows = [(n, within(" ".join(words(1, 60)[:14]), 2 * n + 10)) for n in range(100)]
    items = create_docs_df(spark, [(1, random_text(1, 60))], ITEM_SCHEMA)
    assert decontamination.find_benchmark_matches(
        create_docs_df(spark, rows), items
    ).count() == len(rows)


@pytest.mark.usefixtures("either_join")
def test_detects_partial_item_in_thousands_of_near_duplicates(spark):
    # Synthetic near-duplicate cluster. Some edits fall in the middle of the leaked span.
    item = words(1, 55)
    original = within(" ".join(item[10:30]), 10)
    rows = list(
        enumerate(
            [original, *(replace_random_words(original, n, 1) for n in range(3000))]
        )
    )
    docs = create_docs_df(spark, [*rows, (-1, within(" ".join(item[10:22]), 10))])
    matches_df = decontamination.find_benchmark_matches(
        docs, create_docs_df(spark, [(7, " ".join(item))], ITEM_SCHEMA)
    )
    assert matches_df.count() == len(rows)
    expected = [
        (n, reference_alignment_score(item, text.split()[80:100])) for n, text in rows
    ]
    assert_same_rows(matches_df.select("doc_id", "score"), expected)


@pytest.mark.parametrize(("run", "seed_words"), [(["0"] * 13, 3), (words(2, 13), 13)])
def test_detects_13_gram_overlap_with_single_distinct_seed(spark, run, seed_words):
    docs = create_docs_df(
        spark, [(1, within(" ".join(run), 10)), (2, within(" ".join(run[1:]), 20))]
    )
    items = create_docs_df(spark, [(7, " ".join(words(1, 40) + run))], ITEM_SCHEMA)
    matches_df = decontamination.find_benchmark_matches(docs, items, seed_words)
    assert_same_rows(matches_df.select("doc_id", "score"), [(1, 26)])


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "a b c")]), ([(1, "a b c")], [])]
)
def test_empty_corpus_or_benchmark_drops_no_rows(spark, rows, items):
    docs = create_docs_df(spark, rows)
    assert_same_rows(
        decontamination.drop_contaminated(
            docs, create_docs_df(spark, items, ITEM_SCHEMA)
        ),
        docs,
    )


def test_query_flags_documents_with_long_ngram_overlap(spark, medium_dir):
    def extract_ngrams(text, length):
        tokens = re.findall(r"[^\W_]+", text.casefold())
        return set(zip(*(tokens[n:] for n in range(length))))

    results = collect_by_doc_id(queries.benchmark_leaks(spark, medium_dir))
    flagged_ids = {doc_id for doc_id, row in results.items() if row.contaminated}
    docs, items = (
        read_table_rows(medium_dir, name) for name in ("documents", "benchmark")
    )
    overlapping_ids = {}
    for length in (6, 13):
        item_ngrams = set().union(
            *(extract_ngrams(item["text"], length) for item in items)
        )
        overlapping_ids[length] = {
            doc["doc_id"]
            for doc in docs
            if extract_ngrams(doc["text"], length) & item_ngrams
        }
    assert len(results) == len(docs)
    assert set() < overlapping_ids[13] <= flagged_ids <= overlapping_ids[6]
