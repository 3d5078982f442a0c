"""Convert chat event logs to training text with a loss mask, using only built-in Spark functions.

An event has a ``conv_id``, the ``turn`` it applies to, a ``seq`` that orders it within that turn, a
``kind``, a ``role`` and a ``text``:

- ``message`` starts a message with its role and initial text;
- ``delta`` appends streamed text to the turn's latest message;
- ``edit`` and ``regenerate`` replace that message's text with their own;
- ``delete`` removes that message, unless a later edit or regeneration restores it.

The log is shuffled once, by conversation and ``part``. A part is a range of ``turns_per_part`` turn numbers,
so long conversations are compacted and rendered across many tasks, and no output row grows without bound.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeloom.llm.columns import text_or_empty

MESSAGE = "message"
DELTA = "delta"
EDIT = "edit"
REGENERATE = "regenerate"
DELETE = "delete"
TURNS_PER_PART = 1_000


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as ``opening``, the role, a newline, the text, ``closing`` and a newline.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first character
    of each marker or ``reserved`` string. This prevents text from being parsed as a turn, and unescaping
    restores it exactly.
    """

    opening: str = "<turn>"
    closing: str = "</turn>"
    reserved: tuple[str, ...] = ("###", "<|")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if any(
            len(control) < 2 or "\\" in control or "\n" in control
            for control in self.controls
        ):
            raise ValueError(
                "A control string needs two characters or more, and no backslash or newline."
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """The control strings, which never appear in escaped text."""
        return self.opening, self.closing, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control strings in ``text``."""
        patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return F.regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def header(self, role: Column) -> Column:
        """Build a turn's header: the opening marker, the escaped role and a newline."""
        return F.concat(
            F.lit(self.opening),
            F.replace(self.escape(role), F.lit("\n"), F.lit("\\\n")),
            F.lit("\n"),
        )

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array with the ``role`` and ``text`` of each turn."""
        turn_pattern = rf"(?s)\A{re.escape(self.opening)}((?:[^\\\n]++|\\.)*+)\n(.*)"
        turns = F.array_remove(F.split(formatted, re.escape(f"{self.closing}\n")), "")

        def parse_turn(turn: Column) -> Column:
            role, text = (
                self.unescape(F.regexp_extract(turn, turn_pattern, group))
                for group in (1, 2)
            )
            return F.struct(role.alias("role"), text.alias("text"))

        return F.transform(turns, parse_turn)

    def trained_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Concatenate and unescape the text covered by ``loss_spans``."""
        segments = F.transform(
            loss_spans,
            lambda span: F.substr(
                formatted, span["start"] + 1, span["end"] - span["start"]
            ),
        )
        return self.unescape(F.array_join(segments, ""))


def turn_to_part(turn: Column, turns_per_part: int = TURNS_PER_PART) -> Column:
    """Return the conversation part that a turn belongs to. Null turns are assigned to the last part."""
    return F.coalesce(F.floor(turn / turns_per_part), F.lit(2**63 - 1))


def events_from_turns(turns: DataFrame) -> DataFrame:
    """Convert final ``conv_id``, ``turn``, ``role`` and ``text`` rows to an event log with one message per row."""
    null_seq = F.lit(None).cast("long")
    return turns.select(
        "conv_id",
        "turn",
        null_seq.alias("seq"),
        F.lit(MESSAGE).alias("kind"),
        "role",
        "text",
    )


def compact_events(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Compact events into final messages: ``conv_id``, ``part``, ``position`` in that part, ``role`` and ``text``.

    Events may arrive in any order and are deduplicated by turn and ``seq``. Events with a null ``seq`` are
    all kept and sort first, by role and text. Null turns sort last, and rows with a null ``conv_id`` form one
    conversation. Null roles and texts become empty strings. Events with an unknown or null kind are ignored,
    as are extra columns. A turn's first event starts a message regardless of its kind.
    """
    part = turn_to_part(F.col("turn"), turns_per_part)
    valid_events = events.filter(
        F.col("kind").isin(MESSAGE, DELTA, EDIT, REGENERATE, DELETE)
    ).select(
        "conv_id",
        part.alias("part"),
        "turn",
        "seq",
        "kind",
        *(text_or_empty(name).alias(name) for name in ("role", "text")),
    )
    window = Window.partitionBy("conv_id", "part").orderBy(
        F.asc_nulls_last("turn"), "seq", "role", "text", "kind"
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_same_turn = F.lag(F.struct("turn")).over(window).eqNullSafe(F.struct("turn"))
    helper_cols = {
        "at": F.row_number().over(window),
        "opens": (F.col("kind") == MESSAGE) | ~is_same_turn,
        "delivered_again": is_same_turn
        & (F.lag("seq").over(window) == F.col("seq")).eqNullSafe(True),
    }
    deduplicated = valid_events.withColumns(helper_cols).filter(
        ~F.col("delivered_again")
    )
    numbered = deduplicated.withColumns(
        {
            "position": F.count_if("opens").over(running_window),
            "version": F.count_if(F.col("kind") != DELTA).over(running_window),
        }
    )
    versions = numbered.groupBy("conv_id", "part", "position", "version").agg(
        F.min_by("role", "at").alias("role"),
        F.min_by("kind", "at").alias("kind"),
        F.array_join(
            F.sort_array(F.collect_list(F.struct("at", "text")))["text"], ""
        ).alias("text"),
    )
    messages = versions.groupBy("conv_id", "part", "position").agg(
        F.min_by("role", "version").alias("role"),
        F.max_by(F.struct("kind", "text"), "version").alias("last"),
    )
    return messages.filter(F.col("last.kind") != DELETE).select(
        "conv_id", "part", "position", "role", "last.text"
    )


def render_messages(
    messages: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return the formatted ``text`` and its ``loss_spans`` for each ``conv_id`` and ``part``.

    A span's ``start`` and exclusive ``end`` are code point offsets that cover exactly the escaped text of one
    turn whose role is in ``trained_roles``. Concatenate the parts' texts in order to get the full conversation.
    """
    footer = F.lit(f"{template.closing}\n")
    turns = messages.withColumns(
        {
            "header": template.header(F.col("role")),
            "text": template.escape(F.col("text")),
        }
    )
    running_window = Window.partitionBy("conv_id", "part").orderBy("position")
    end = F.sum(F.length("header") + F.length("text") + F.length(footer)).over(
        running_window
    ) - F.length(footer)
    span = F.struct((F.col("end") - F.length("text")).alias("start"), "end")
    rendered = F.struct("position", F.concat("header", "text", footer).alias("turn"))
    return (
        turns.withColumn("end", end)
        .groupBy("conv_id", "part")
        .agg(
            F.array_join(F.sort_array(F.collect_list(rendered))["turn"], "").alias(
                "text"
            ),
            F.sort_array(
                F.collect_list(
                    F.when(F.col("role").isin(*template.trained_roles), span)
                )
            ).alias("loss_spans"),
        )
    )


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Compact an event log and render it. An empty log or a conversation with no final messages produces no rows.

    Empty messages are kept as turns, and text is never truncated. See :func:`compact_events` for how nulls,
    ties and duplicates are handled.
    """
    return render_messages(compact_events(events, turns_per_part), template)
