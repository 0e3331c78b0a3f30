"""Test end to end that each corpus pipeline stage is reflected in the final data mix."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import create_docs_df, replace_random_words, random_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = random_text(9000, 30)


def write_data_dir(spark, data_dir, texts, labels):
    rows = [
        (n, text, None, f"source{n % 2}", len(text or "")) for n, text in texts.items()
    ]
    tables = {
        "documents": create_docs_df(spark, rows, SCHEMA),
        "labels": create_docs_df(spark, labels, "doc_id long, quality int, toxic int"),
        "benchmark": create_docs_df(
            spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_only_targeted_content(spark, tmp_path, monkeypatch):
    # The insult and the email address are synthetic.
    clean = {n: random_text(n, 120) for n in range(100)}
    toxic = {n: random_text(n, 60) + " zorfwit" for n in range(100, 115)}
    duplicates = {200: clean[1], 201: replace_random_words(clean[2], 0, 1)}
    contaminated = {
        300: f"{random_text(300, 50)} {replace_random_words(BENCHMARK_ITEM, 0, 3)}"
    }
    others = {400: f"{random_text(400, 20)} me@example.org", 401: None, 402: ""}
    labels = [(n, 1, int(n in toxic)) for n in range(20, 112)]
    data_dir = write_data_dir(
        spark, tmp_path, clean | toxic | duplicates | contaminated | others, labels
    )

    outputs = []
    original_checkpoint = corpus_pipeline.checkpoint_as_table

    def spy_checkpoint(df):
        outputs.append(original_checkpoint(df))
        return outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "checkpoint_as_table", spy_checkpoint)
    mix = corpus_pipeline.run(spark, data_dir).collect()

    stage_texts = [
        dict(output.select("doc_id", "text").collect()) for output in outputs
    ]
    redacted = clean | others | {400: f"{random_text(400, 20)} [EMAIL]"}
    assert stage_texts[:3] == [
        clean | duplicates | contaminated | others,
        clean | contaminated | others,
        clean | others,
    ]
    assert stage_texts[3] == redacted
    assert all(output.dtypes == outputs[0].dtypes for output in outputs[:4])
    assert all(row.text == redacted[row.doc_id] for row in mix)
    source_counts = Counter(row.source for row in mix)
    assert 2.2 < source_counts["source0"] / source_counts["source1"] < 2.8


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, {}, [])).collect()
        == []
    )
