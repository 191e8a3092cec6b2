"""Build training examples from group conversations, one per participant's perspective."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_union,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    explode,
    first,
    floor,
    isnull,
    length,
    lit,
    nullif,
    regexp_replace,
    replace,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    trim,
    when,
    width_bucket,
    xxhash64,
    zeroifnull,
)

from tripwell.llm.columns import hash_bucket
from tripwell.operators.joins import broadcast_if_small
from tripwell.operators.ranking import running_total
from tripwell.session import materialize

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"
# ChatML message delimiters.
MESSAGE_START = "<|im_start|>"
MESSAGE_END = "<|im_end|>"
_NULL_TURN_SENTINEL = -(1 << 63)
_PART_KEY = ["conv_id", "part", "slice"]


def rotate_perspectives(
    turns_df: DataFrame, *, speaker_column: str = "role", turns_per_part: int = 1024
) -> DataFrame:
    """Render each conversation once per participant as the assistant, with others as named users.

    `turns_df` has `conv_id`, an integer `turn`, the speaker and `text`; other columns are ignored.
    `system` turns remain system messages, and a null or blank speaker becomes the user `unknown`.
    Neither gets a perspective, so a conversation with only such turns produces no rows. Null text
    is treated as empty, exact duplicates are removed, ties on `turn` are broken by speaker and
    text, and null turn numbers sort first. Rows with a null `conv_id` are dropped. `<|` in a text
    or name is escaped as `< |` to prevent message injection.

    Returns per conversation, part and `speaker`: the ChatML `text`; `loss_spans`, the zero-based
    `start` and `end` character offsets of the speaker's message bodies, including the end marker;
    `turn_mask`, which flags the speaker's messages; `n_turns` and `n_loss_chars`.

    A task collects at most about twice `turns_per_part` turns. A conversation is split only if it
    has more than `turns_per_part` distinct turns, regardless of their numbering. Each part is
    rendered for its own speakers; ordered by the zero-based `part` and `slice`, the parts cover
    every turn. Only a skewed turn number with many distinct rows is salted into multiple slices.

    Later parts are prefixed with context from earlier ones: the conversation's leading system
    messages, the latest system message and the preceding turn. Context turns are always false in
    `turn_mask` and excluded from `n_turns`, so every turn is trained on and counted once.
    """
    speaker_name = trim(regexp_replace(col(speaker_column).cast("string"), r"\s+", " "))
    normalized_df = turns_df.where(col("conv_id").isNotNull()).select(
        "conv_id",
        col("turn").cast("long").alias("turn"),
        nullif(speaker_name, lit("")).alias("speaker"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )
    assignments_df = _compute_part_assignments(normalized_df, turns_per_part)
    sorted_turns = sort_array(collect_set(_turn_struct())).alias("turns")
    parts_df = (
        _join_part_assignments(normalized_df, assignments_df, "left")
        .groupBy(*_PART_KEY)
        .agg(sorted_turns)
    )
    parts_df = parts_df.join(
        _contexts(_join_part_assignments(normalized_df, assignments_df, "inner")),
        _PART_KEY,
        "left",
    )
    participants = F.filter(
        array_distinct("turns.speaker"), lambda speaker: speaker != SYSTEM
    )
    context_messages = transform(
        "context", lambda turn: _render_message(turn, col("speaker"), masked=True)
    )
    part_messages = transform(
        "turns", lambda turn: _render_message(turn, col("speaker"))
    )
    messages = concat(coalesce(context_messages, array()), part_messages).alias(
        "messages"
    )
    perspectives_df = parts_df.withColumn("speaker", explode(participants))
    lines = transform(
        "messages", lambda msg: concat(msg["header"], msg["body"], lit("\n"))
    )
    num_loss_chars = aggregate(
        "loss_spans", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    examples_df = perspectives_df.select(
        *_PART_KEY, "speaker", "turns", messages
    ).select(
        *_PART_KEY,
        "speaker",
        array_join(lines, "").alias("text"),
        _compute_loss_spans(col("messages")).alias("loss_spans"),
        col("messages.trained").alias("turn_mask"),
        size("turns").alias("n_turns"),
    )
    return examples_df.withColumn("n_loss_chars", num_loss_chars)


def _compute_part_assignments(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Compute `part` (from the prior turn count) and `slices` per turn number in long conversations."""
    counts_df = _count_turns_in_long_conversations(turns_df, turns_per_part)
    count = col("count")
    ranked_df = running_total(
        counts_df, ["conv_id"], ["number"], col("stretch"), count, "rank"
    )
    assignments_df = ranked_df.select(
        "conv_id",
        "number",
        floor((col("rank") - count) / turns_per_part).alias("part"),
        ceil(count / turns_per_part).alias("slices"),
    )
    return broadcast_if_small(materialize(assignments_df))


def _join_part_assignments(
    turns_df: DataFrame, assignments_df: DataFrame, how: str
) -> DataFrame:
    """Add each turn's `part` and `slice`. An inner join keeps only the long conversations."""
    joined_df = turns_df.withColumn("number", _turn_number()).join(
        assignments_df, ["conv_id", "number"], how
    )
    salt = hash_bucket(col("slices"), "speaker", "text")
    return joined_df.withColumns(
        {"part": zeroifnull("part"), "slice": zeroifnull(salt)}
    )


def _contexts(assigned_df: DataFrame) -> DataFrame:
    """Build each later part's `context` of earlier turns, using one summary row per part."""
    is_system = col("speaker").eqNullSafe(SYSTEM)
    summaries_df = assigned_df.groupBy(*_PART_KEY).agg(
        collect_set(when(is_system, _turn_struct())).alias("system"),
        F.min(when(~is_system, _turn_struct())).alias("first_said"),
        F.max(_turn_struct()).alias("last"),
    )
    part_window = Window.partitionBy("conv_id").orderBy("part", "slice")
    preceding_window = part_window.rowsBetween(Window.unboundedPreceding, -1)
    summaries_df = summaries_df.withColumn(
        "first_said", F.min("first_said").over(part_window)
    )
    leading_system_turns = F.filter(
        "system", lambda turn: isnull("first_said") | (turn < col("first_said"))
    )
    latest_turns = array(
        F.max(array_max("system")).over(preceding_window),
        F.max("last").over(preceding_window),
    )
    context_turns = array_union(
        first(leading_system_turns).over(preceding_window), array_compact(latest_turns)
    )
    contexts_df = summaries_df.select(
        *_PART_KEY, sort_array(context_turns).alias("context")
    )
    return broadcast_if_small(materialize(contexts_df.where("context IS NOT NULL")))


def _count_turns_in_long_conversations(
    turns_df: DataFrame, turns_per_part: int
) -> DataFrame:
    """Return each turn `number` with its distinct turn `count` and its range bucket (`stretch`).

    Conversations that fit in a single part need no ranking and are skipped. No text is shuffled.
    """
    turn_bounds = (F.min("turn").alias("first"), F.max("turn").alias("last"))
    sizes_df = turns_df.groupBy("conv_id").agg(F.count("*").alias("size"), *turn_bounds)
    long_convs_df = broadcast_if_small(
        materialize(sizes_df.where(col("size") > turns_per_part))
    )
    range_bucket = zeroifnull(width_bucket("turn", "first", "last", ceil(sqrt("size"))))
    return materialize(
        turns_df.join(long_convs_df, "conv_id")
        .groupBy(
            "conv_id", _turn_number().alias("number"), range_bucket.alias("stretch")
        )
        .agg(count_distinct(xxhash64("speaker", "text")).alias("count"))
    )


def _turn_number() -> Column:
    return coalesce("turn", lit(_NULL_TURN_SENTINEL))


def _turn_struct() -> Column:
    return struct("turn", "speaker", "text")


def _render_message(
    turn: Column, perspective: Column, *, masked: bool = False
) -> Column:
    def escape_markers(text: Column) -> Column:
        return replace(text, lit("<|"), lit("< |"))

    is_assistant = turn["speaker"].eqNullSafe(perspective)
    user_role = concat(
        lit("user name="), coalesce(turn["speaker"], lit(UNKNOWN_SPEAKER))
    )
    role = (
        when(is_assistant, "assistant")
        .when(turn["speaker"] == SYSTEM, SYSTEM)
        .otherwise(escape_markers(user_role))
    )
    return struct(
        concat(lit(MESSAGE_START), role, lit("\n")).alias("header"),
        concat(escape_markers(turn["text"]), lit(MESSAGE_END)).alias("body"),
        (is_assistant & lit(not masked)).alias("trained"),
    )


def _compute_loss_spans(messages: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["position"] + length(message["header"])
        end = start + length(message["body"])
        extended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(message["trained"], extended_spans).otherwise(acc["spans"])
        return struct((end + 1).alias("position"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: int, end: int>>").alias("spans")
    return aggregate(
        messages, struct(lit(0).alias("position"), empty_spans), accumulate_spans
    )["spans"]
