"""Cluster near-duplicates with a grouped prefix join (Bouros, Ge and Mamoulis, VLDB 2012).

Documents with the same prefix and size form one *group*, and the join runs on groups. Group pairs
that pass the length, position, signature and count filters are expanded to their *members*, the
distinct shingle sets, which are then verified.

A cluster of a million near-duplicates has half a trillion edges, but a million are enough to
connect it. Each group is therefore first compared with one pivot per token. A *cell* is the subset
of a group's members currently assigned to one component, and the full join pairs only cells from
different components. No pair that could change a cluster is skipped.
"""

import logging
from fractions import Fraction
from functools import partial
from itertools import count
from math import inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.documents import select_id_and_text, pack_rows, materialize_lookup
from tillbook.llm.shingles import (
    FIRST_FREQUENT_TOKEN,
    SimilarityConfig,
    compute_prefixes,
    verified,
)
from tillbook.operators.components import connected_components
from tillbook.operators.skew import Lookup
from tillbook.storage import (
    CheckpointFn,
    checkpoint_as_table,
    checkpoint_with_metrics,
    make_table_checkpointer,
)

logger = logging.getLogger(__name__)

# Tuning parameters. They affect the execution plan but never the result.
PAIRS_PER_POSTING = 8
POSTINGS_PER_TASK = 256
_PIVOTS_PER_CELL = 8
_WORTHWHILE_SHRINKAGE = 0.8


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    Text is split on ASCII whitespace, with A-Z lowercased. Two documents are linked if the Jaccard
    similarity of their shingle sets is at least ``threshold``, and each component is identified by
    its smallest id. A text shorter than ``shingle_words`` words is a single shingle. A null or
    blank text has no shingles and is never linked. A row with a null id is never linked and has a
    null component. Duplicate rows get the same result.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word or more, and a threshold above 0 and at most 1"
        )
    similarity = SimilarityConfig(
        shingle_words, Fraction(threshold).limit_denominator(1_000_000)
    )
    texts = select_id_and_text(docs)
    shingle_sets, set_metrics = checkpoint_with_metrics(
        compute_prefixes(texts, similarity), checkpoint_as_table, rows=F.count("*")
    )
    is_linkable = F.isnotnull("doc_id") & (F.col("size") > 0)
    distinct_sets = shingle_sets.where(is_linkable).groupBy("group", "fingerprint")
    postings, posting_metrics = checkpoint_with_metrics(
        _build_shared_postings(shingle_sets.where(is_linkable)),
        checkpoint_as_table,
        rows=F.count("*"),
    )
    keep = make_table_checkpointer(set_metrics["rows"] + posting_metrics["rows"])
    members = keep(
        distinct_sets.agg(F.min("doc_id").alias("member"), F.count("*").alias("copies"))
    )
    labels = _find_components(members, postings, texts, similarity, keep)

    component_ids = labels.rows.groupBy("component").agg(F.min("member").alias("name"))
    labelled = Lookup.of(component_ids, "component", keep=keep).join_to(
        _assign_components(members, labels), "left"
    )
    clusters = labelled.where("name IS NOT NULL OR copies > 1").select(
        "group", "fingerprint", F.coalesce("name", "member").alias("name")
    )
    clustered = Lookup.of(clusters, "group", "fingerprint", keep=keep).join_to(
        shingle_sets, "left"
    )
    return clustered.select(
        "doc_id",
        F.col("size").cast("long").alias("n_shingles"),
        F.when(is_linkable & F.isnotnull("name"), F.col("name"))
        .otherwise(F.col("doc_id"))
        .alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, preserving all columns.

    Rows that share an id are deduplicated. Documents with no words or a null id are all retained.
    """
    clusters = cluster_near_duplicates(docs, shingle_words, threshold).where(
        F.isnotnull("doc_id")
    )
    duplicate_stats = clusters.groupBy("doc_id").agg(
        F.bool_or(F.col("component_id") < F.col("doc_id")).alias("is_copy"),
        F.count("*").alias("rows"),
    )
    duplicate_ids = materialize_lookup(
        duplicate_stats.where("is_copy OR rows > 1"), "doc_id"
    )
    deduplicated = duplicate_ids.join_to(pack_rows(docs), "anti")
    if not duplicate_ids.rows.where("NOT is_copy").isEmpty():
        same_id_rows = duplicate_ids.join_to(pack_rows(docs)).where("NOT is_copy")
        deduplicated = deduplicated.union(
            same_id_rows.select("doc_id", "row").dropDuplicates(["doc_id"])
        )
    return deduplicated.select("row.*")


def _is_frequent() -> Column:
    """Check whether a token is frequent.

    Only rare tokens, whose counts are known to be small, have all their postings sent to one task.
    """
    return F.col("token") >= FIRST_FREQUENT_TOKEN


def _build_shared_postings(shingle_sets: DataFrame) -> DataFrame:
    """Explode each group's prefix into ``token`` and ``position``, dropping unshared rare tokens."""
    has_multiple_sets = F.min("fingerprint") != F.max("fingerprint")
    groups = shingle_sets.groupBy("group", "size", "prefix").agg(
        has_multiple_sets.alias("varied"),
        F.when(~has_multiple_sets, F.first("signature")).alias("signature"),
    )
    is_frequent = _is_frequent()
    # Signatures are only worth shuffling for tokens with many postings.
    postings = (
        groups.select("*", F.posexplode("prefix").alias("position", "token"))
        .drop("prefix")
        .withColumn("signature", F.when(is_frequent, F.col("signature")))
    )
    posting_count = F.count("*").over(
        Window.partitionBy("token", F.when(is_frequent, F.col("group")))
    )
    flagged = postings.withColumn(
        "shared", is_frequent | F.col("varied") | (posting_count > 1)
    )
    return flagged.where("shared").drop("shared", "varied")


def _find_components(
    members: DataFrame,
    postings: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    keep: CheckpointFn,
) -> Lookup:
    """Return the ``component`` of each ``member`` that is linked to another."""
    make_lookup = partial(Lookup.of, keep=keep)

    def verify_and_merge(labels: Lookup | None, pairs: DataFrame) -> Lookup:
        endpoints = F.sort_array(F.array("member", "pivot")).alias("ends")
        unique_pairs = (
            pairs.where("member <> pivot")
            .groupBy(endpoints)
            .agg(F.min("pivot").alias("pivot"))
        )
        member = F.array_remove("ends", F.col("pivot"))[0].alias("member")
        candidates, metrics = checkpoint_with_metrics(
            unique_pairs.select(member, "pivot"), keep, pairs=F.count("*")
        )
        logger.info("verifying %d pairs", metrics["pairs"])
        if labels and not metrics["pairs"]:
            return labels
        edges = verified(candidates, texts, similarity, keep)
        components = connected_components(
            edges.union(labels.rows) if labels else edges, keep
        )
        return make_lookup(components.toDF("member", "component"), "member")

    representatives = members.groupBy("group").agg(F.min("member").alias("delegate"))
    cells = make_lookup(
        representatives.withColumn("component", F.col("delegate")), "group"
    )
    within_group_pairs = cells.join_to(members).select("member", "delegate")
    # The set in which a token appears earliest has the fewest unique shingles, so it is likely the
    # original and makes a good pivot.
    cross_group_pairs = _find_pivot_pairs(
        cells.join_to(postings), F.col("position"), similarity, keep
    )
    labels = verify_and_merge(None, cross_group_pairs.union(within_group_pairs))

    is_probe = ~F.col("in_largest") & similarity.is_early(
        F.struct("size", "position"), F.col("size")
    )
    previous_estimate = inf
    for iteration in count():
        labelled = _assign_components(members, labels)
        cells = labelled.groupBy("group", "component").agg(
            F.min("member").alias("delegate")
        )
        unresolved_postings, metrics = checkpoint_with_metrics(
            _find_cross_component_postings(
                make_lookup(cells, "group").join_to(postings), keep
            ),
            keep,
            postings=F.count("*"),
            pairs=F.sum(F.when(is_probe, F.col("holders").cast("double"))),
        )
        if not metrics["postings"]:
            return labels
        estimated_pairs = metrics["pairs"] or 0
        is_within_budget = estimated_pairs <= PAIRS_PER_POSTING * metrics["postings"]
        if (
            is_within_budget
            or estimated_pairs >= _WORTHWHILE_SHRINKAGE * previous_estimate
        ):
            return verify_and_merge(
                labels,
                _expand_cell_pairs(
                    _find_candidate_cell_pairs(unresolved_postings, similarity),
                    labelled,
                ),
            )
        random_rank = F.xxhash64("delegate", F.lit(iteration))
        labels = verify_and_merge(
            labels,
            _find_pivot_pairs(unresolved_postings, random_rank, similarity, keep),
        )
        previous_estimate = estimated_pairs


def _assign_components(members: DataFrame, labels: Lookup) -> DataFrame:
    joined = labels.join_to(members, "left")
    return joined.withColumn("component", F.coalesce("component", "member"))


def _find_pivot_pairs(
    postings: DataFrame, rank: Column, similarity: SimilarityConfig, keep: CheckpointFn
) -> DataFrame:
    """Pair each cell with the few pivots that cover a large enough fraction of its prefix."""
    entry = F.struct("delegate", "component", "size", "position", "signature")
    top_ranked = F.min(F.struct(rank.alias("rank"), entry.alias("entry")))
    rare = postings.where(~_is_frequent())
    frequent = postings.where(_is_frequent())
    pivot_lookup = Lookup.of(
        frequent.groupBy("token").agg(top_ranked.alias("first")), "token", keep=keep
    )
    pivot = F.col("first.entry")
    prefix_length = F.col("size") * float(1 - similarity.threshold)
    return (
        rare.withColumn("first", top_ranked.over(Window.partitionBy("token")))
        .unionByName(pivot_lookup.join_to(frequent))
        .where(
            (F.col("component") != pivot["component"])
            & similarity.may_link(entry, pivot)
        )
        .groupBy(
            F.col("delegate").alias("member"), pivot["delegate"].alias("pivot"), "size"
        )
        .agg(F.count("*").alias("tokens"))
        .where(F.col("tokens") * _PIVOTS_PER_CELL >= prefix_length)
        .select("member", "pivot")
    )


def _find_cross_component_postings(
    postings: DataFrame, keep: CheckpointFn
) -> DataFrame:
    """Return the postings of tokens that occur in more than one component.

    ``holders`` is the token's posting count, and ``in_largest`` flags the component with the most
    postings. For a rare token, any component can serve as the largest.
    """
    token_window = Window.partitionBy("token")
    min_component, max_component = (
        agg_fn("component").over(token_window) for agg_fn in (F.min, F.max)
    )
    rare = postings.where(~_is_frequent()).withColumns(
        {
            "holders": F.count("*").over(token_window),
            "largest": min_component,
            "is_open": min_component < max_component,
        }
    )
    frequent = postings.where(_is_frequent())
    by_token = frequent.groupBy("token", "component").count().groupBy("token")
    token_stats = by_token.agg(
        F.sum("count").alias("holders"),
        F.max_by("component", "count").alias("largest"),
        (F.count("*") > 1).alias("is_open"),
    )
    return (
        rare.unionByName(
            Lookup.of(token_stats.where("is_open"), "token", keep=keep).join_to(
                frequent
            )
        )
        .where("is_open")
        .withColumn("in_largest", F.col("component") == F.col("largest"))
        .drop("is_open", "largest")
    )


def _find_candidate_cell_pairs(
    postings: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return all cross-component cell pairs (``one``, ``other``) that pass the filters.

    Only cells outside a token's largest component are on the probe side of the join. Tokens with
    many postings are salted to spread them across tasks.
    """
    cell = F.struct("group", "component").alias("cell")
    entries = postings.select(
        "token",
        F.struct(cell, "size", "position", "signature").alias("entry"),
        F.ceil(F.col("holders") / POSTINGS_PER_TASK).alias("ways"),
        "in_largest",
    )
    left, right = F.col("one"), F.col("other")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("ways") - 1))
    probe_side = entries.where("NOT in_largest").select(
        "token", all_salts.alias("way"), F.col("entry").alias("one")
    )
    salt = F.pmod(F.xxhash64("entry"), "ways")
    index_side = entries.select(
        "token", salt.alias("way"), F.col("entry").alias("other"), "in_largest"
    )
    is_canonical_pair = F.col("in_largest") | (
        left["cell"]["component"] < right["cell"]["component"]
    )
    min_overlap = similarity.least_early(left["size"], right["size"])
    # Either cell may be on the probe side depending on the token, so normalize the pair order.
    cells = left["cell"], right["cell"]
    return (
        probe_side.join(index_side.hint("merge"), ["token", "way"])
        .where(is_canonical_pair & similarity.may_link(left, right))
        .groupBy(F.least(*cells).alias("one"), F.greatest(*cells).alias("other"))
        .agg((F.count("*") >= F.min(min_overlap)).alias("passes"))
        .where("passes")
    )


def _expand_cell_pairs(cell_pairs: DataFrame, members: DataFrame) -> DataFrame:
    cell = F.struct("group", "component")
    left = members.select(cell.alias("one"), "member")
    right = members.select(cell.alias("other"), F.col("member").alias("pivot"))
    return cell_pairs.join(left, "one").join(right, "other").select("member", "pivot")
