"""Render multi-party conversations as training examples, one per participant. Runs entirely in the JVM."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    floor,
    lead,
    length,
    lit,
    nullif,
    regexp_replace,
    replace,
    row_number,
    sequence,
    sort_array,
    struct,
    trim,
    when,
)

UNKNOWN_SPEAKER = "unknown"

_TURN_ORDER = ("turn", "speaker", "said")


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``start``, a header line, the text, ``end`` and a newline. Defaults to ChatML."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    system: str = "system"
    assistant: str = "assistant"
    named_user: str = "user name="

    def header(
        self, speaker: Column, participant: Column, system_speaker: str
    ) -> Column:
        name = self.defused(regexp_replace(speaker, r"\s", "_"))
        role = (
            when(speaker == system_speaker, self.system)
            .when(speaker == participant, self.assistant)
            .otherwise(concat(lit(self.named_user), name))
        )
        return concat(lit(self.start), role, lit("\n"))

    def defused(self, text: Column) -> Column:
        """Escape turn markers by inserting a space, so that message text cannot spoof another speaker's turn."""
        for marker in (self.start, self.end):
            text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return text


def render_perspectives(
    turns: DataFrame,
    speaker_col: str = "role",
    system_speaker: str = "system",
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Render each conversation in ``turns`` (``conv_id``, ``turn``, ``speaker_col``, ``text``) once per participant.

    The participant gets the assistant role, ``system_speaker`` the system role, and all other speakers are named users.
    Returns ``conv_id``, ``part``, ``participant``, ``n_turns``, ``text``, ``mask`` and ``n_trained_chars``. The loss
    mask covers the participant's messages and their end markers, as end-exclusive spans of code points.

    By default, the whole conversation is part 0. Set ``turns_per_part`` to split it into parts of that many consecutive
    turns, each rendered for every participant in the conversation. A part is prefixed with all earlier system turns
    and the most recent non-system turn. These context turns are excluded from the mask and from ``n_turns``.

    Identical rows are deduplicated, and ties on turn number are broken by speaker and text. Null turn numbers sort
    first, null or blank speakers become 'unknown', null text is treated as empty, and rows with a null ``conv_id`` form
    one conversation. A conversation with only system turns has no participants and produces no rows.
    """
    if turns_per_part is not None and turns_per_part < 1:
        raise ValueError(f"A part must have at least one turn, not {turns_per_part}.")
    speaker_name = coalesce(
        nullif(trim(col(speaker_col).cast("string")), lit("")), lit(UNKNOWN_SPEAKER)
    )
    escaped_text = template.defused(coalesce(col("text").cast("string"), lit("")))
    conversations = (
        turns.select(
            "conv_id", "turn", speaker_name.alias("speaker"), escaped_text.alias("said")
        )
        .repartition("conv_id")
        .distinct()
        .withColumn(
            "participants",
            array_remove(
                collect_set("speaker").over(_conversation_window()), system_speaker
            ),
        )
    )
    body = concat("said", lit(template.end))
    line = concat(
        template.header(col("speaker"), col("participant"), system_speaker),
        body,
        lit("\n"),
    )
    running_window = (
        _conversation_window("part", "participant")
        .orderBy(*_TURN_ORDER)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_target = ~col("carried") & (col("speaker") == col("participant"))
    return (
        _split_into_parts(conversations, system_speaker, turns_per_part)
        .withColumn("participant", explode("participants"))
        .withColumn("line", line)
        .withColumn("end", F.sum(length("line")).over(running_window) - 1)
        .withColumn(
            "span",
            when(is_target, struct((col("end") - length(body)).alias("start"), "end")),
        )
        .groupBy("conv_id", "part", "participant")
        .agg(
            expr("count_if(NOT carried) AS n_turns"),
            concat_ws(
                "", sort_array(collect_list(struct("end", "line")))["line"]
            ).alias("text"),
            sort_array(collect_list("span")).alias("mask"),
        )
        .withColumn(
            "n_trained_chars",
            expr("aggregate(mask, 0L, (total, span) -> total + span.end - span.start)"),
        )
    )


def _conversation_window(*columns: Column | str) -> WindowSpec:
    return Window.partitionBy("conv_id", *columns)


def _split_into_parts(
    conversations: DataFrame, system_speaker: str, turns_per_part: int | None
) -> DataFrame:
    """Assign each turn to a ``part`` and copy it, flagged as ``carried``, to later parts that need it as context."""
    if turns_per_part is None:
        return conversations.selectExpr("*", "0L AS part", "false AS carried")
    turn_index = row_number().over(_conversation_window().orderBy(*_TURN_ORDER)) - 1
    is_system = col("speaker") == system_speaker
    next_turn_part = when(
        ~is_system,
        lead("own_part").over(_conversation_window(is_system).orderBy(*_TURN_ORDER)),
    )
    return (
        conversations.withColumn("own_part", floor(turn_index / turns_per_part))
        .withColumn(
            "last_part",
            coalesce(next_turn_part, F.max("own_part").over(_conversation_window())),
        )
        .withColumn("part", explode(sequence("own_part", "last_part")))
        .withColumn("carried", col("part") > col("own_part"))
    )
