"""Audit a replica of a WARC collection against its original with Merkle trees.

Each file has one tree. A leaf hashes, in order, the records that start in one offset range, and an
internal node hashes its children. Matching roots prove that a file is intact. When roots differ,
only mismatched branches are traversed, so comparison cost scales with the amount of corruption
rather than the collection size.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.documents import materialize_lookup
from tillbook.llm.warc import index_warc_records
from tillbook.operators.frames import union_batches
from tillbook.operators.running import with_running
from tillbook.sources.files import Files
from tillbook.storage import checkpoint_as_table, checkpoint_with_metrics

_NODE = ["file_path", "node"]

# (finding, match keys) rules for matching original records to the replica, most reliable first.
_LIKENESSES = (
    ("same", ["offset", "digest"]),
    ("moved", ["digest"]),
    ("altered", ["record_id"]),
    ("altered", ["offset"]),
)


@dataclass(frozen=True)
class MerkleTrees:
    """Per-file Merkle trees: ``levels[0]`` holds the leaves and the last level holds the roots.

    Each level has the columns ``file_path``, ``node`` and ``hash``. A node with a single child
    inherits its hash, so a file's root does not depend on the height of other files' trees.
    """

    records: DataFrame
    levels: list[DataFrame]
    range_bytes: int
    fanout: int

    @classmethod
    def at(cls, spark: SparkSession, source: str, **shape: int) -> "MerkleTrees":
        """Build trees for the WARC files in a directory or archive."""
        files = Files.at(spark, source, r"\.warc(\.gz)?\z")
        return cls.of(
            index_warc_records(files.spread(files.rows, "file_path"), files.root),
            **shape,
        )

    @classmethod
    def of(
        cls, records: DataFrame, range_bytes: int = 1 << 16, fanout: int = 16
    ) -> "MerkleTrees":
        """Build and checkpoint trees from ``index_warc_records``. Duplicate files count once."""
        if range_bytes < 1 or fanout < 2:
            raise ValueError(
                "a range needs a byte or more, and a node two children or more"
            )
        bucketed = records.withColumn("node", F.expr(f"offset DIV {range_bytes}"))
        checkpointed, metrics = checkpoint_with_metrics(
            bucketed, checkpoint_as_table, last=F.max("node")
        )
        entries = checkpointed.withColumn(
            "hash", F.concat_ws(":", "offset", "length", "digest")
        )
        leaves = entries.groupBy(*_NODE).agg(
            _hash("leaf", _collect_ordered_hashes("offset")).alias("hash")
        )
        levels = [checkpoint_as_table(leaves)]
        while fanout ** (len(levels) - 1) <= (metrics["last"] or 0):
            child_hashes = _collect_ordered_hashes("node")
            parent_hash = F.when(F.count("*") == 1, child_hashes[0]).otherwise(
                _hash("node", child_hashes)
            )
            parents = (
                levels[-1]
                .groupBy("file_path", F.expr(f"node DIV {fanout}"))
                .agg(parent_hash)
            )
            levels.append(checkpoint_as_table(parents.toDF(*_NODE, "hash")))
        return cls(checkpointed, levels, range_bytes, fanout)

    def level(self, height: int) -> DataFrame:
        """Return the nodes ``height`` levels above the leaves, each with its ``parent``."""
        nodes = self.levels[min(height, len(self.levels) - 1)]
        return nodes.withColumn("parent", F.expr(f"node DIV {self.fanout}"))


def audit_fixity(original: MerkleTrees, replica: MerkleTrees) -> DataFrame:
    """Return one ``finding`` per file, with both root hashes, and one per record that differs.

    A file is ``intact``, ``damaged``, ``missing_file`` or ``extra_file``. In a damaged file, an
    original record can be ``altered``, ``missing`` or ``moved``, and a record found only in the
    replica is ``extra``; ``offset``, ``length`` and ``record_id`` identify the record. Records with
    the same match keys are paired in file order. Two empty collections produce no rows.
    """
    if (original.range_bytes, original.fanout) != (replica.range_bytes, replica.fanout):
        raise ValueError(
            "trees can only be compared if they have the same ranges and fanout"
        )
    sides = (original, replica)
    root_height = max(len(side.levels) for side in sides) - 1
    roots = checkpoint_as_table(_compared(*(side.level(root_height) for side in sides)))
    mismatches = roots.where("hash <> replica_hash")
    for height in reversed(range(root_height)):
        mismatched_parents = mismatches.select(
            "file_path", F.col("node").alias("parent")
        )
        parent_lookup = materialize_lookup(mismatched_parents, "file_path", "parent")
        children = _compared(
            *(parent_lookup.join_to(side.level(height), "semi") for side in sides)
        )
        mismatches = children.where("NOT hash <=> replica_hash")
    leaf_lookup = materialize_lookup(mismatches.select(*_NODE), *_NODE)
    record_findings = _diff_records(
        *(leaf_lookup.join_to(side.records, "semi") for side in sides)
    )

    finding = (
        F.when(F.isnull("replica_hash"), "missing_file")
        .when(F.isnull("hash"), "extra_file")
        .when(F.col("hash") == F.col("replica_hash"), "intact")
        .otherwise("damaged")
    )
    file_findings = roots.select("file_path", finding, "hash", "replica_hash")
    file_findings = file_findings.toDF("file_path", "finding", "root", "replica_root")
    return record_findings.unionByName(file_findings, allowMissingColumns=True)


def _collect_ordered_hashes(place: str) -> Column:
    return F.sort_array(F.collect_set(F.struct(place, "hash")))["hash"]


def _hash(kind: str, parts: Column) -> Column:
    return F.sha2(F.concat_ws(",", F.lit(kind), parts), 256)


def _compared(original: DataFrame, replica: DataFrame) -> DataFrame:
    replica_hashes = replica.select(*_NODE, F.col("hash").alias("replica_hash"))
    return original.select(*_NODE, "hash").join(replica_hashes, _NODE, "full")


def _diff_records(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Match original and replica records one rule at a time and report the differences.

    One lost byte shifts every later offset in its file, and any number of records may share a
    match key. To avoid skew, running counts are computed over evenly sized partitions, so no
    single task has to process a whole file or match key.
    """
    unmatched = union_batches(
        original.selectExpr("*", "1 AS originals", "0 AS copies"),
        replica.selectExpr("*", "0 AS originals", "1 AS copies"),
    ).distinct()
    is_original = F.col("originals") == 1
    rank = F.when(is_original, F.col("running_originals")).otherwise(
        F.col("running_copies")
    )
    has_counterpart = rank <= F.least("overall_originals", "overall_copies")
    file_order = ["offset", "originals", "digest"]
    findings = []
    for finding, keys in _LIKENESSES:
        counted = with_running(
            unmatched, ["originals", "copies"], file_order, ["file_path", *keys]
        )
        is_matched = F.isnotnull(keys[0]) & has_counterpart
        findings.append(
            _select_findings(counted.where(is_matched & is_original), F.lit(finding))
        )
        unmatched = counted.where(~is_matched).select(unmatched.columns)
    findings.append(
        _select_findings(unmatched, F.when(is_original, "missing").otherwise("extra"))
    )
    return union_batches(*findings).where("finding <> 'same'")


def _select_findings(records: DataFrame, finding: Column) -> DataFrame:
    return records.select(
        "file_path", finding.alias("finding"), "offset", "length", "record_id"
    )
