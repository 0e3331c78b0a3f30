"""Mix sources to target weights with weighted fair queueing, using only Spark SQL functions.

Each source is a cyclic queue of its documents in random order. A *visit* is one occurrence of a
document in the mix. Its virtual finish time is the source's cumulative word count divided by the
source's target. The mix is all visits sorted by finish time and truncated at the budget, so every
contiguous range has the target proportions.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.documents import materialize_lookup, sanitize_text
from tillbook.operators.running import with_position, with_running
from tillbook.operators.skew import repeat_rows
from tillbook.storage import checkpoint_as_table, checkpoint_with_metrics

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class MixPlan(NamedTuple):
    """A planned mix: ``queues`` has one row per document and ``visits`` one per output position."""

    queues: DataFrame
    visits: DataFrame

    def shares(self) -> DataFrame:
        """Return each document's ``size``, words ``taken``, and source size and ``target``."""
        source_totals = self.visits.groupBy("queue").agg(
            F.max("served").alias("served")
        )
        is_selected = (F.col("size") > 0) & (F.col("served") >= F.col("running_size"))
        num_epochs = F.expr("(served - running_size) DIV source_size + 1")
        copies = F.when(is_selected, num_epochs).otherwise(0)
        return (
            materialize_lookup(source_totals, "queue")
            .join_to(self.queues, "left")
            .select(
                "key.doc_id",
                "size",
                "source_size",
                "target",
                (copies * F.col("size")).alias("taken"),
                "queue.source",
                copies.alias("copies"),
            )
        )

    def applied_to(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus in order, with one row of ``docs`` per visit.

        Adds ``mix_position`` (1-based) and ``mix_epoch`` (0-based), overwriting any existing
        columns with those names.
        """
        position_lookup = materialize_lookup(
            self.visits.select("key", "position", "epoch"), "key"
        )
        mixed = position_lookup.join_to(self._row_per_key(docs))
        mixed = mixed.repartitionByRange("position").sortWithinPartitions("position")
        row = F.col("row").withField("mix_position", F.col("position"))
        row = row.withField("mix_epoch", F.col("epoch"))
        return mixed.select(row.alias("row")).select("row.*")

    def _row_per_key(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to one ``row`` per key to prevent fan-out in the join with visits."""
        keyed = docs.select(_document_key().alias("key"), F.struct("*").alias("row"))
        duplicate_keys = materialize_lookup(
            self.queues.where("twin = 2").select("key"), "key"
        )
        if not duplicate_keys.row_count:
            return keyed
        deduplicated = duplicate_keys.join_to(keyed, "semi").dropDuplicates(["key"])
        return duplicate_keys.join_to(keyed, "anti").union(deduplicated)


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, nulls last."""
    sources = docs.select(F.col("source").cast("string")).distinct()
    ranked = with_position(sources, [F.asc_nulls_last("source")])
    weight_index = ((F.col("position") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source", F.get(F.lit([*map(float, cycle)]), weight_index).alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``docs`` using the ``weight`` of each ``source``.

    The budget is ``budget_share`` times the total word count. Each source's target is capped at
    ``max_epochs`` times its size, and the excess is redistributed to other sources by weight.
    Documents are never split: a source ends within one document of its target, and the mix never
    exceeds the budget. The same rows and seed produce the same mix regardless of partitioning or
    row order.

    Null is treated as a regular source. A source without a positive weight has a target of 0. A
    null or blank text has size 0 and is never selected. Every row counts as a document, including
    rows with a null id and duplicates (same id, source and text, numbered by ``twin``). In the
    mixed corpus, duplicates all take their remaining columns from one of those rows. Ties in
    finish time are broken by source. Empty input produces an empty mix.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError("a mix needs a budget of 0 or more and at least one epoch")
    word_count = F.regexp_count(sanitize_text(), F.lit(_WORD_PATTERN)).cast("long")
    keyed = docs.select(_document_key().alias("key"), word_count.alias("size"))
    numbered = repeat_rows(
        keyed.groupBy("key", "size").agg(F.count("*").alias("twin")), "twin"
    )
    random_sort_key = F.xxhash64("key", "twin", F.lit(seed))
    doc_sizes, metrics = checkpoint_with_metrics(
        numbered.withColumns({"queue": F.struct("key.source"), "lot": random_sort_key}),
        checkpoint_as_table,
        words=F.sum("size"),
    )
    budget = budget_share * (metrics["words"] or 0)
    targets = materialize_lookup(
        _compute_source_targets(doc_sizes, weights, budget, max_epochs), "queue"
    )
    shuffled = with_running(
        targets.join_to(doc_sizes), ["size"], ["lot", "key", "twin"], by=["queue"]
    )
    queues = checkpoint_as_table(shuffled.drop("lot", "overall_size"))
    return MixPlan(
        queues, _order_and_truncate_visits(_schedule_visits(queues, max_epochs), budget)
    )


def _document_key() -> Column:
    """Build a document's join key. Nulls inside a struct compare as equal, so it is null-safe."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        F.xxhash64(F.col("text").cast("string")).alias("text_hash"),
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Compute targets by water-filling: a shared level times each source's weight, up to its cap."""
    queue_key = F.struct(F.col("source").cast("string").alias("source")).alias("queue")
    source_weights = (
        weights.where("weight > 0")
        .groupBy(queue_key)
        .agg(F.max("weight").alias("weight"))
    )
    sources = checkpoint_as_table(
        doc_sizes.groupBy("queue")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "queue", "left")
        .withColumn("cap", F.col("source_size") * max_epochs)
    )
    saturation_order = [F.col("cap") / F.col("weight"), "queue"]
    running_totals = with_running(
        sources.dropna(subset="weight"), ["cap", "weight"], saturation_order
    )
    # Each row gives a candidate level with only the preceding sources capped; the true level is
    # the maximum.
    remaining_words = budget - (F.col("running_cap") - F.col("cap"))
    remaining_weight = (
        F.col("overall_weight") - F.col("running_weight") + F.col("weight")
    )
    level = (
        running_totals.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )
    target = F.least("cap", F.coalesce("weight", F.lit(0.0)) * float(level))
    return sources.select("queue", "source_size", target.cast("double").alias("target"))


def _schedule_visits(queues: DataFrame, max_epochs: int) -> DataFrame:
    """Return the visits that start before their source reaches its target."""
    return (
        queues.where("size > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        .withColumn(
            "served", F.col("epoch") * F.col("source_size") + F.col("running_size")
        )
        .where("served - size < target")
        .select(
            "key",
            "queue",
            "size",
            "epoch",
            "served",
            F.expr("served / target AS finish"),
        )
    )


def _order_and_truncate_visits(visits: DataFrame, budget: float) -> DataFrame:
    """Range-sort the visits by finish time, number them and truncate at the budget."""
    counted = visits.withColumn("visit", F.lit(1))
    ordered = with_running(counted, ["size", "visit"], ["finish", "queue", "served"])
    return ordered.where(F.col("running_size") <= budget).select(
        "key", "queue", "epoch", "served", F.col("running_visit").alias("position")
    )
