"""An exact edit-distance self-join that does not compare all pairs.

From Li et al., "Pass-Join: A Partition-based Method for Similarity Joins" (2011). If a text is
split into k + 1 segments, k edits leave at least one intact and shift it by a bounded offset.
Joining on segments therefore yields the candidate pairs, and only those are compared in full.
Duplicate texts, such as placeholder names, are compared once and then expanded to their ids.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlake.operators.joins import (
    ROWS_PER_SALT,
    find_skewed_keys,
    join_on,
    large,
    salted_join,
)
from shiftlake.runtime import checkpoint
from shiftlake.schemas import INT

_SIGNATURE = ("length", "part", "segment")


def similar_pairs(
    df: DataFrame,
    block_cols: Sequence[str],
    max_edits: int,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Find all row pairs with equal ``block_cols`` whose ``text`` is at most ``max_edits`` apart.

    ``df`` must have a unique ``id``. Returns ``id_a`` < ``id_b``, the blocking columns and
    ``distance``.
    """
    df = checkpoint(df.select("id", "text", *block_cols))
    text_counts = checkpoint(
        df.groupBy("text", *block_cols).agg(F.count("*").alias("crowd"))
    )
    text_pairs = _similar_texts(text_counts, block_cols, max_edits, rows_per_salt)
    other_df = df.withColumnsRenamed({"id": "other_id", "text": "other_text"})
    with_other_id = join_on(text_pairs, large(other_df), [*block_cols, "other_text"])
    join_keys = [*block_cols, "text"]
    skewed_keys = find_skewed_keys(df, join_keys, rows_per_salt)
    id_pairs = salted_join(
        with_other_id, df, join_keys, skewed_keys, F.col("id"), rows_per_salt
    )
    return id_pairs.filter(
        (F.col("distance") > 0) | (F.col("id") < F.col("other_id"))
    ).select(
        F.least("id", "other_id").alias("id_a"),
        F.greatest("id", "other_id").alias("id_b"),
        *block_cols,
        "distance",
    )


def _similar_texts(
    text_counts: DataFrame,
    block_cols: Sequence[str],
    max_edits: int,
    rows_per_salt: int,
) -> DataFrame:
    """Return each similar pair of distinct texts once, plus a self-pair for each duplicate text."""
    parts = range(max_edits + 1)
    index_positions = [(0, part, 0) for part in parts]
    # Some intact segment has at most `part` edits before it, and the remaining ones after it.
    probe_positions = [
        (length_diff, part, shift)
        for length_diff in parts
        for part in parts
        for shift in range(-part, part + 1)
        if abs(length_diff - shift) <= max_edits - part
    ]
    shorter = _segments(text_counts, block_cols, index_positions, len(parts), "shorter")
    longer = _segments(text_counts, block_cols, probe_positions, len(parts), "longer")

    join_keys = [*block_cols, *_SIGNATURE]
    skewed_keys = find_skewed_keys(shorter, join_keys, rows_per_salt)
    candidates = salted_join(
        longer, shorter, join_keys, skewed_keys, F.col("shorter.text"), rows_per_salt
    )
    is_ordered_pair = (F.col("longer.surplus") > 0) | (
        F.col("longer.text") > F.col("shorter.text")
    )
    is_duplicate = (F.col("longer.text") == F.col("shorter.text")) & (
        F.col("longer.crowd") > 1
    )
    return (
        candidates.filter(is_ordered_pair | is_duplicate)
        .select(
            F.col("longer.text").alias("text"),
            F.col("shorter.text").alias("other_text"),
            *block_cols,
            F.levenshtein("longer.text", "shorter.text", max_edits).alias("distance"),
        )
        .filter(F.col("distance") >= 0)
        .distinct()
    )


def _segments(
    df: DataFrame,
    block_cols: Sequence[str],
    positions: list[tuple[int, int, int]],
    num_parts: int,
    side: str,
) -> DataFrame:
    """For each (length_diff, part, shift), extract the substring ``shift`` characters from where
    segment ``part`` would be in a text that is ``length_diff`` characters shorter."""
    structs_sql = ", ".join(
        f"struct({a} AS surplus, {b} AS part, {c} AS shift)" for a, b, c in positions
    )
    length = F.length("text") - F.col("surplus")
    start, end = (((F.col("part") + i) * length / num_parts).cast(INT) for i in (0, 1))
    offset = start + F.col("shift")
    return (
        df.selectExpr("*", f"inline(array({structs_sql}))")
        .filter((length >= 0) & (offset >= 0))
        .select(
            *block_cols,
            length.alias("length"),
            "part",
            F.substring("text", offset + 1, end - start).alias("segment"),
            F.struct("text", "crowd", "surplus").alias(side),
        )
    )
