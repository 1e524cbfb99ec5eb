"""Assemble CSV records from the lines of files that were split across tasks.

Most lines are already complete records. Multiline records, which contain a quoted line break, are
reassembled even when they span a split boundary.

Whether a line ends inside a quoted field depends on whether it starts inside one, so both cases
are evaluated. If they agree, the line resets the quote state regardless of earlier lines (the
``settles`` column); otherwise it either toggles or preserves the state. The state after a line is
therefore the parity of the number of lines that open a quote, counted from the last reset. A file
block behaves like a single line, so the same prefix scan runs first within blocks and then across
them.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shiftlake.functions.delimited import has_unclosed_quote, split_fields
from shiftlake.operators.joins import join_on, measured
from shiftlake.operators.merge import union_all
from shiftlake.operators.running import CHUNK, Ordered, running_max
from shiftlake.runtime import Store

# An unclosed quote can turn the rest of a large file into one record. Records above this size have
# their fields counted line by line first, and are assembled only if the count matches the header.
COUNT_FIELDS_ABOVE_BYTES = 2**20

_FILE_COLUMNS = ("file_name", "delimiter")


def assemble_records(lines: DataFrame, store: Store) -> DataFrame:
    """Assemble lines into (file_name, delimiter, record) rows.

    Each ``line`` has a ``block``, a ``line_no`` that orders it within the block, and its file's
    ``width`` (field count) and ``ends_in_line_break`` flag. Header lines and empty lines outside
    quotes are skipped. An unclosed quote extends to the end of its file.
    """
    annotated = _with_quote_states(lines, store)
    is_multiline = F.col("starts_inside") | F.col("ends_inside")
    single_line_records = annotated.filter(~is_multiline & (F.col("line") != ""))
    return single_line_records.select(
        *_FILE_COLUMNS, F.col("line").alias("record")
    ).unionByName(_concat_record_lines(store(annotated.filter(is_multiline))))


def _with_quote_states(lines: DataFrame, store: Store) -> DataFrame:
    line = F.col("line")
    delimiter = F.col("delimiter")
    quote_stays_open = has_unclosed_quote(F.concat(F.lit('"'), line), delimiter)
    block_window = Window.partitionBy("file_name", "block").orderBy("line_no")
    transitions = (
        lines.withColumn("line_no", F.row_number().over(block_window))
        .filter((F.col("block") > 0) | (F.col("line_no") > 1))
        .withColumn("opens", has_unclosed_quote(line, delimiter))
        .withColumn("settles", F.col("opens") == quote_stays_open)
    )
    local_states = store(_compute_quote_states(transitions, block_window))

    blocks = local_states.groupBy("file_name", "block").agg(
        F.max_by("ends_inside", "line_no").alias("opens"),
        F.max("end_is_certain").alias("settles"),
    )
    block_states = _compute_quote_states(
        blocks, Window.partitionBy("file_name").orderBy("block")
    )
    # At most one row per input split, and only for splits that start inside a quoted field.
    mid_quote_blocks = block_states.filter("starts_inside").select(
        "file_name", "block", F.lit(True).alias("_begun_inside")
    )

    def resolve_state(state_col: str, is_certain_col: str) -> Column:
        return F.col(state_col) != (
            F.col("_begun_inside").isNotNull() & ~F.col(is_certain_col)
        )

    joined = join_on(
        local_states, measured(mid_quote_blocks), ["file_name", "block"], "left"
    )
    return joined.withColumns(
        {
            "starts_inside": resolve_state("starts_inside", "start_is_certain"),
            "ends_inside": resolve_state("ends_inside", "end_is_certain"),
        }
    )


def _compute_quote_states(transitions: DataFrame, order: WindowSpec) -> DataFrame:
    """Compute the quote state before and after each transition, assuming an unquoted initial
    state. A state is flagged as certain if it does not depend on that assumption."""
    window = order.rowsBetween(Window.unboundedPreceding, 0)
    opens = F.col("opens").cast("int")
    open_count = F.col("_opened")
    baseline = F.col("_settled")
    return (
        transitions.withColumn("_opened", F.sum(opens).over(window))
        .withColumn(
            "_settled", F.max(F.when(F.col("settles"), open_count - opens)).over(window)
        )
        .withColumns(
            {
                "ends_inside": (open_count - F.zeroifnull(baseline)) % 2 == 1,
                "end_is_certain": baseline.isNotNull(),
            }
        )
        .withColumns(
            {
                "starts_inside": F.lag("ends_inside", 1, False).over(order),
                "start_is_certain": F.lag("end_is_certain", 1, False).over(order),
            }
        )
        .drop("opens", "settles", "_opened", "_settled")
    )


def _concat_record_lines(pieces: DataFrame) -> DataFrame:
    """Concatenate lines into records. An oversized record with the wrong field count is null."""
    position = F.struct("block", "line_no")
    record_key = [*_FILE_COLUMNS, "first_line"]
    ordered = Ordered(
        pieces.withColumn(CHUNK, F.col("block")), ["file_name"], ["line_no"]
    )
    keyed = ordered.scan(
        first_line=running_max(F.when(~F.col("starts_inside"), position))
    ).result()

    requoted_line = F.concat_ws("", F.when(F.col("starts_inside"), '"'), "line")
    num_fields = F.sum(F.size(split_fields(requoted_line, F.col("delimiter"))) - 1) + 1
    is_oversized = F.sum(F.octet_length("line") + 1) > COUNT_FIELDS_ABOVE_BYTES
    record_checks = keyed.groupBy(*record_key).agg(
        (is_oversized & (num_fields != F.max("width"))).alias("is_runaway")
    )
    rejected_records = record_checks.filter(F.col("is_runaway"))
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "line_no", "line")))
    includes_final_newline = F.every(F.col("ends_inside") & F.col("ends_in_line_break"))
    record = F.concat_ws("\n", sorted_lines["line"], F.when(includes_final_newline, ""))
    accepted_lines = join_on(keyed, rejected_records, record_key, "left_anti")
    assembled_records = accepted_lines.groupBy(*record_key).agg(record.alias("record"))
    return union_all([assembled_records, rejected_records]).select(
        *_FILE_COLUMNS, "record"
    )
