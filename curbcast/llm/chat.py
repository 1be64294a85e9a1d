"""Chat formatting by prefix-target expansion, using only built-in DataFrame functions.

Each assistant turn becomes a separate example: all earlier turns are its context, and only that
reply contributes to the loss. A turn is formatted as ``<turn>role<say>text</turn>`` plus a newline.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    inline,
    lead,
    left,
    length,
    lit,
    regexp_replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from curbcast.llm.texts import sanitise_text

OPEN, SAY, CLOSE = "<turn>", "<say>", "</turn>\n"

# Matches the part of a control tag after "<", including any number of escaping backslashes.
_CONTROL_TAG_SUFFIX_PATTERN = r"(\\*+(?:/?turn|say)>)"


def escape(text: Column) -> Column:
    """Escape control tags, including already escaped ones, by adding a backslash after ``<``."""
    return regexp_replace(text, f"<{_CONTROL_TAG_SUFFIX_PATTERN}", r"<\\$1")


def unescape(text: Column) -> Column:
    return regexp_replace(text, rf"<\\{_CONTROL_TAG_SUFFIX_PATTERN}", "<$1")


def build_training_examples(
    turns: DataFrame,
    target_role: str = "assistant",
    keep_unanswered: bool = True,
    examples_per_task: int = 32,
) -> DataFrame:
    """Build training examples from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``n_turns`` (the reply's position in its conversation), ``text``, and the
    loss mask as zero-based code point offsets ``[loss_start, loss_end)``. ``is_whole`` marks the
    example that contains all turns. If a conversation does not end in a reply, ``keep_unanswered``
    adds a final example with an empty mask, so that no turn is lost.

    Null roles and texts are treated as empty strings, and null ids form one conversation. Null
    turn numbers sort last, ties are broken by role and text, and duplicate rows are kept as
    separate turns. Other columns are ignored, and empty input produces empty output.

    The final example contains the full conversation, which must therefore fit in one row. Total
    output size is quadratic in conversation length, so long conversations are expanded across
    multiple tasks.
    """
    transcripts = _format_transcripts(turns, target_role, keep_unanswered)
    is_long = size("targets") > examples_per_task
    chunk_starts = sequence(lit(1), size("targets"), lit(examples_per_task))
    chunks = (
        transcripts.filter(is_long)
        .withColumn("first", explode(chunk_starts))
        .withColumn("targets", F.slice("targets", "first", examples_per_task))
        .repartition("conv_id", "first")
        .drop("first")
    )
    targets = transcripts.filter(~is_long).unionByName(chunks)
    return targets.select("conv_id", "transcript", inline("targets")).select(
        "conv_id",
        "n_turns",
        left("transcript", "end").alias("text"),
        "loss_start",
        "loss_end",
        "is_whole",
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted example into an array of structs with the original ``role`` and ``text``."""

    def parse_turn(turn: Column) -> Column:
        role = substr(substring_index(turn, SAY, 1), lit(len(OPEN) + 1))
        content = substring_index(turn, SAY, -1)
        return struct(unescape(role).alias("role"), unescape(content).alias("text"))

    return transform(array_remove(split(text, CLOSE), ""), parse_turn)


def trainable_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    start = col("loss_start")
    end = col("loss_end")
    return unescape(substr("text", start + 1, end - start))


def _format_transcripts(
    turns: DataFrame, target_role: str, keep_unanswered: bool
) -> DataFrame:
    """Return one formatted transcript per conversation, with the offsets of each example."""
    turns = turns.select(
        "conv_id",
        "turn",
        sanitise_text("role").alias("role"),
        sanitise_text("text").alias("text"),
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    cumulative_window = turn_window.rowsBetween(Window.unboundedPreceding, 0)
    content = escape(col("text"))
    formatted = concat(lit(OPEN), escape(col("role")), lit(SAY), content, lit(CLOSE))
    is_reply = col("role") == target_role

    turns_with_offsets = turns.withColumns(
        {
            "n_turns": row_number().over(turn_window),
            "end": F.sum(length(formatted)).over(cumulative_window).cast("int"),
            "is_whole": lead("role").over(turn_window).isNull(),
        }
    )
    loss_end = col("end") - len(CLOSE)
    loss_start = loss_end - when(is_reply, length(content)).otherwise(0)
    target = struct(
        "n_turns",
        "end",
        loss_start.alias("loss_start"),
        loss_end.alias("loss_end"),
        "is_whole",
    )
    ends_example = is_reply | (col("is_whole") & lit(keep_unanswered))
    sorted_turns = sort_array(
        collect_list(struct("n_turns", formatted.alias("formatted")))
    )
    return turns_with_offsets.groupBy("conv_id").agg(
        concat_ws("", sorted_turns["formatted"]).alias("transcript"),
        sort_array(collect_list(when(ends_example, target))).alias("targets"),
    )
