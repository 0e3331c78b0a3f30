"""Find record boundaries for splitting a large CSV file whose fields may contain line breaks.

Whether a line break ends a record depends on all preceding text, but that reduces to one of three
parser states. For each block and each possible start state, tasks compute the end state and the
first record boundary. Chaining these transitions gives the actual states and boundaries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions import csv_text
from tillbook.operators.frames import with_columns_once
from tillbook.sources.files import Files


def find_record_boundaries(files: Files, block_bytes: int) -> DataFrame:
    """Return ``borders`` for each ``file_path``: record-aligned offsets about one block apart.

    The header is between the first two offsets.
    """
    block_offsets = F.sequence(F.lit(0), F.col("size_bytes") - 1, F.lit(block_bytes))
    blocks_df = files.ranges(F.array_append(block_offsets, F.col("size_bytes")))
    # Use a single-byte encoding so that a block can safely end in the middle of a UTF-8 character.
    decoded_df = with_columns_once(
        blocks_df, {"text": F.decode("file_bytes", "ISO-8859-1")}
    )
    block_summary = F.struct(
        "offset", csv_text.chunk_state_transitions("text").alias("outcomes")
    )
    has_content = F.col("text").rlike(r"[^\r\n\xEF\xBB\xBF]")
    per_file_df = decoded_df.groupBy("file_path").agg(
        F.sort_array(F.collect_list(block_summary)).alias("blocks"),
        F.min(F.when(has_content, F.col("offset"))).alias("header_block"),
        F.max(F.when(F.col("text").contains('"'), F.col("offset"))).alias(
            "last_quote_block"
        ),
        F.sum(F.length("text")).alias("size"),
    )
    states_df = with_columns_once(per_file_df, {"states": _block_start_states()})
    return states_df.select("file_path", _chunk_boundaries().alias("borders"))


def _block_start_states() -> Column:
    """Return the parser state at the start of each block, as bytes with one digit per block."""
    return F.aggregate(
        "blocks",
        F.lit(b"%d" % csv_text.FIELD_START),
        lambda states, block: F.concat(
            states,
            block["outcomes"][_state_at(states, -1)]["state"]
            .cast("string")
            .cast("binary"),
        ),
    )


def _chunk_boundaries() -> Column:
    def find_boundary(block: Column, index: Column) -> Column:
        # An unclosed quote is treated as plain text, so no field is quoted after the last quote.
        may_be_quoted = block["offset"] <= F.col("last_quote_block")
        state = F.when(may_be_quoted, _state_at(F.col("states"), index + 1)).otherwise(
            csv_text.PLAIN
        )
        record_end = block["offset"] + block["outcomes"][state]["record_end"]
        return F.when(block["offset"] > F.col("header_block"), record_end)

    boundaries = F.array_compact(F.transform("blocks", find_boundary))
    return F.concat(F.array(F.lit(0).cast("bigint")), boundaries, F.array("size"))


def _state_at(states: Column, position: Column | int) -> Column:
    return F.substring(states, position, 1).cast("string").cast("int")
