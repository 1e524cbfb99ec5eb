"""Format conversations as training transcripts with loss spans, using only Spark expressions.

A message is ``<|im_start|>role\\ntext<|im_end|>\\n``. Consecutive turns with the same role are
merged into one message, separated by ``<|im_sep|>``. Within turn text, ``<|`` is escaped with a
backslash, as is anything that already looks escaped. This prevents marker injection and lets every
transcript be parsed back into exactly its original turns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlake.operators.joins import find_skewed_keys, join_on
from shiftlake.operators.running import split_into_chunks, running_count

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>"
TURNS_PER_PART = 1000

_ADJACENT_ROLE_COLUMNS = ("role_before", "role_after")


def escape(text: Column) -> Column:
    """Add a backslash between each ``<`` and ``|`` separated by zero or more backslashes."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Remove the backslashes added by ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def format_conversations(
    turns: DataFrame,
    trained_role: str = "assistant",
    train_on_markers: bool = False,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as transcripts.

    Returns ``conv_id``, ``part``, ``is_whole``, ``n_messages``, ``transcript``, ``loss_spans`` and
    ``continued_role``. Loss spans give the ``start`` and exclusive ``end``, in code points, of each
    ``trained_role`` turn. With ``train_on_markers``, a span includes the turn's closing marker.

    Each conversation produces one row (part 0) unless it exceeds ``turns_per_part`` turns. Longer
    ones are split into parts so that no task collects a conversation of unbounded length.
    Concatenating the parts in order gives the full transcript. If a part starts mid-message,
    ``continued_role`` is that message's role; otherwise it is null. A message is counted in the
    part where it starts, and span offsets are relative to their part.

    Null roles and texts are treated as empty, and texts are never split or truncated. Unnumbered
    turns sort last, ties are broken by role and text, and duplicate rows are kept. Rows with a null
    ``conv_id`` form one conversation. Other columns are ignored. Empty input returns no rows.
    """
    turn = F.struct(
        F.col("turn").isNull().alias("is_unnumbered"),
        "turn",
        *(
            F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in ("role", "text")
        ),
    )
    parts = _assign_parts(turns.select("conv_id", turn.alias("turn")), turns_per_part)
    escaped_turns = F.transform(
        F.sort_array(F.collect_list("turn")),
        lambda turn: _turn_struct(F.url_encode(turn["role"]), escape(turn["text"])),
    )
    prev_role, next_role = map(F.col, _ADJACENT_ROLE_COLUMNS)
    continued_role = F.when(
        F.url_encode(prev_role) == F.get("turns", 0)["role"], prev_role
    )
    ends_mid_message = (
        F.url_encode(next_role) == F.try_element_at("turns", F.lit(-1))["role"]
    )

    def render_message(message: Column, index: Column) -> Column:
        header = F.concat(F.lit(START), message["role"], F.lit("\n"))
        needs_header = (index > 0) | continued_role.isNull()
        return F.concat_ws(
            "", F.when(needs_header, header), message["text"], F.lit(END + "\n")
        )

    terminated = F.array_join(F.transform("messages", render_message), "")
    unterminated = F.regexp_replace(terminated, rf"\Q{END}\E\n\z", SEPARATOR)
    spans = _loss_spans(F.col("turns"), continued_role, trained_role, train_on_markers)
    return (
        parts.groupBy("conv_id", "part", "is_whole")
        .agg(
            escaped_turns.alias("turns"),
            *(F.max(name).alias(name) for name in _ADJACENT_ROLE_COLUMNS),
        )
        .filter(F.size("turns") > 0)
        .withColumn("messages", _merge_consecutive_turns(F.col("turns")))
        .select(
            "conv_id",
            "part",
            "is_whole",
            (F.size("messages") - continued_role.isNotNull().cast("long")).alias(
                "n_messages"
            ),
            F.when(ends_mid_message, unterminated)
            .otherwise(terminated)
            .alias("transcript"),
            spans.alias("loss_spans"),
            continued_role.alias("continued_role"),
        )
    )


def parse_turns(transcript: Column, continued_role: Column | None = None) -> Column:
    """Parse a transcript or part into an array of turns with their original ``role`` and ``text``.

    Turns of a message that started in an earlier part are assigned ``continued_role``.
    """

    def parse_message(message: Column, index: Column) -> Column:
        header_end = F.when(index > 0, F.instr(message, "\n")).otherwise(0)
        body = F.substring(
            message, header_end + 1, F.length(message) - header_end - len(END) - 1
        )
        header_role = F.url_decode(F.substring_index(message, "\n", 1))
        role = F.when(index > 0, header_role).otherwise(continued_role)
        turns = F.transform(
            _split(body, SEPARATOR), lambda text: _turn_struct(role, unescape(text))
        )
        return F.when(message != "", turns).otherwise(F.array())

    terminated = F.regexp_replace(transcript, rf"\Q{SEPARATOR}\E\z", END + "\n")
    return F.flatten(F.transform(_split(terminated, START), parse_message))


def extract_loss_texts(transcript: Column, loss_spans: Column) -> Column:
    """Return the unescaped text covered by each loss span."""
    return F.transform(
        loss_spans,
        lambda span: unescape(
            F.substring(transcript, span["start"] + 1, span["end"] - span["start"])
        ),
    )


def conversation_digests(transcripts: DataFrame) -> DataFrame:
    """Parse transcripts into per-conversation counts and checksums to reconcile with the source.

    ``turns_sha256`` covers the role and text of every turn, each followed by a newline;
    ``loss_sha256`` covers the text in the loss spans. SHA-256 digests cannot be merged, so unlike
    formatting, this audit does concatenate the parts of a split conversation. For all other
    conversations, only the digests are shuffled.
    """
    lines = F.transform(
        "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    )
    loss_texts = extract_loss_texts(F.col("transcript"), F.col("loss_spans"))
    turns = parse_turns(F.col("transcript"), F.col("continued_role"))
    parts = transcripts.withColumn("turns", turns).withColumns(
        {"lines": F.array_join(lines, ""), "trained": F.array_join(loss_texts, "")}
    )

    def compute_digest(name: str) -> Column:
        part_value = F.when(F.col("is_whole"), F.sha2(name, 256)).otherwise(F.col(name))
        sorted_parts = F.sort_array(
            F.collect_list(F.struct("part", part_value.alias("piece")))
        )
        concatenated = F.array_join(sorted_parts["piece"], "")
        return F.when(F.every("is_whole"), concatenated).otherwise(
            F.sha2(concatenated, 256)
        )

    return parts.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        compute_digest("lines").alias("turns_sha256"),
        F.sum(F.length("trained")).alias("loss_chars"),
        compute_digest("trained").alias("loss_sha256"),
        F.sum(F.length("transcript")).alias("formatted_chars"),
        F.sum("n_messages").alias("n_messages"),
    )


def _assign_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add ``part`` and ``is_whole``. Row numbers are computed only for oversized conversations.

    At each part boundary, an extra row with a null turn passes each side's role to the adjacent
    part as its ``role_before`` or ``role_after``.
    """
    single_part_cols = {"part": F.lit(0).cast("long"), "is_whole": F.lit(True)}
    single_part_cols |= dict.fromkeys(
        _ADJACENT_ROLE_COLUMNS, F.lit(None).cast("string")
    )
    skewed_keys = find_skewed_keys(turns, ["conv_id"], turns_per_part)
    if skewed_keys is None:
        return turns.withColumns(single_part_cols)
    regular_turns, skewed_turns = (
        join_on(turns, skewed_keys, ["conv_id"], how, nulls_match=True)
        for how in ("anti", "semi")
    )
    order_by = [F.col("turn"), F.col("copy")]
    with_tiebreaker = skewed_turns.withColumn("copy", F.monotonically_increasing_id())
    numbered = (
        split_into_chunks(with_tiebreaker, ["conv_id"], order_by)
        .scan(number=running_count())
        .result()
    )
    part = F.floor((F.col("number") - 1) / turns_per_part)
    index_in_part = (F.col("number") - 1) % turns_per_part
    role = F.col("turn.role")
    part_offsets = F.array(
        F.lit(0),
        F.when((index_in_part == 0) & (part > 0), -1),
        F.when(index_in_part == turns_per_part - 1, 1),
    )
    part_offset = F.col("step")
    split_turns = numbered.withColumn(
        "step", F.explode(F.array_compact(part_offsets))
    ).select(
        "conv_id",
        F.when(part_offset == 0, F.col("turn")),
        part + part_offset,
        F.lit(False),
        F.when(part_offset == 1, role),
        F.when(part_offset == -1, role),
    )
    return regular_turns.withColumns(single_part_cols).union(split_turns)


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _split(text: Column, marker: str) -> Column:
    return F.split(text, rf"\Q{marker}\E")


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role into a single message."""

    def merge_turn(messages: Column, turn: Column) -> Column:
        last = F.try_element_at(messages, F.lit(-1))
        merged = _turn_struct(
            turn["role"], F.concat(last["text"], F.lit(SEPARATOR), turn["text"])
        )
        updated_messages = F.array_append(
            F.slice(messages, 1, F.size(messages) - 1), merged
        )
        return F.when(last["role"] == turn["role"], updated_messages).otherwise(
            F.array_append(messages, turn)
        )

    return F.aggregate(
        turns, F.array().cast("array<struct<role: string, text: string>>"), merge_turn
    )


def _loss_spans(
    turns: Column, continued_role: Column, trained_role: str, train_on_markers: bool
) -> Column:
    """Compute loss spans. The accumulator's ``at`` field is the previous text's end offset."""

    def make_state(offset: Column, role: Column, spans: Column) -> Column:
        return F.struct(offset.alias("at"), role.alias("role"), spans.alias("spans"))

    def update_state(acc: Column, turn: Column) -> Column:
        boundary_length = F.length(turn["role"]) + len(f"{END}\n{START}\n")
        markup_length = F.when(acc["role"] == turn["role"], len(SEPARATOR)).otherwise(
            boundary_length
        )
        start = acc["at"] + markup_length
        end = start + F.length(turn["text"])
        span = F.struct(
            start.alias("start"), (end + len(END) * train_on_markers).alias("end")
        )
        is_trained_role = turn["role"] == F.url_encode(F.lit(trained_role))
        spans = F.when(is_trained_role, F.array_append(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return make_state(end, turn["role"], spans)

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    initial_offset = F.when(continued_role.isNull(), -len(f"{END}\n")).otherwise(
        -len(SEPARATOR)
    )
    initial_state = make_state(
        initial_offset, F.url_encode(continued_role), empty_spans
    )
    return F.aggregate(turns, initial_state, update_state, lambda acc: acc["spans"])
