"""Find strings at edit distance 1 without pairwise comparison.

Each string is indexed by itself and by each of its single-character deletions. If one string's
deletion equals another whole string, they differ by one insertion. If two strings match after
a deletion at the same position, they differ by one substitution.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A key contains only the block around the deletion plus a SHA-256 digest of the rest, so keys
# stay short even for free text thousands of characters long.
BLOCK_SIZE = 64


def find_one_edit_edges(texts: DataFrame) -> DataFrame:
    """Return (``node``, ``other``) edges between distinct strings, given as ``node`` and ``text``.

    Each edge joins two strings one insertion, deletion or substitution apart, and every such pair
    is connected by a path. Strings sharing a key are linked to a representative rather than
    pairwise, so the edge count grows with the total string length. Since the strings are distinct,
    a key has at most ``BLOCK_SIZE`` times the alphabet size in rows.
    """
    key_window = Window.partitionBy("key").orderBy("deleted")
    whole_text_node = F.min(F.when(F.col("deleted") == 0, F.col("node"))).over(
        key_window
    )
    same_position_node = F.min("node").over(
        key_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    return (
        deletion_keys(texts)
        .select("node", F.coalesce(whole_text_node, same_position_node).alias("other"))
        .filter("node <> other")
    )


def deletion_keys(texts: DataFrame) -> DataFrame:
    """Return each ``node``'s keys with the ``deleted`` position in the block (0 if no deletion)."""
    text = F.col("text")
    start = F.col("start")
    is_whole = F.col("whole")
    # Whole-string blocks are one character shorter so that their keys can match deletion keys.
    width = F.when(is_whole, BLOCK_SIZE - 1).otherwise(BLOCK_SIZE)
    context = F.concat(F.left(text, start), F.substr(text, start + width + 1))
    digest = F.sha2(F.concat_ws(":", start, context), 256)
    blocks = (
        texts.withColumn(
            "start", F.explode(F.sequence(F.lit(0), F.length(text), F.lit(BLOCK_SIZE)))
        )
        .withColumn("whole", F.explode(F.lit([True, False])))
        .filter(is_whole | (start < F.length(text)))
        .select(
            "node",
            "whole",
            F.substr(text, start + 1, width).alias("block"),
            F.when(F.length(text) > width, digest).otherwise("").alias("context"),
        )
    )
    block = F.col("block")
    deleted_pos = F.col("deleted")
    positions = F.when(is_whole, F.lit([0])).otherwise(
        F.sequence(F.lit(1), F.length(block))
    )
    return blocks.withColumn("deleted", F.explode(positions)).select(
        "node",
        "deleted",
        F.concat(
            F.left(block, deleted_pos - 1), F.substr(block, deleted_pos + 1), "context"
        ).alias("key"),
    )
