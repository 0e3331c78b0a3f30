"""Helpers for building small synthetic corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "_salt _slice component component_id contaminated count doc epoch features group is_copy"
    " is_toxic item key labels lot n_shingles position queue row rows score seed size spans target"
    " token vector weight"
).split()


def words(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    ]


def random_text(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    return " ".join(words(seed, num_words, alphabet))


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words in ``text`` with unique tokens."""
    tokens = text.split(" ")
    for index in random.Random(seed).sample(range(len(tokens)), num_replacements):
        tokens[index] = f"x{seed}y{index}"
    return " ".join(tokens)


def create_docs_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from ``rows``, adding ``CONFLICTING_COLUMNS`` to test name collisions."""
    df = spark.createDataFrame(list(rows), schema)
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row["doc_id"]: row for row in df.collect()}


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "Pandas", "Arrow"))
