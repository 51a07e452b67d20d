"""Chat formatting: conversations become one training text with a loss mask.

A finite-state machine over the roles checks the order of turns: the state is the role
last read, and the template lists which roles may follow it.  All of it is built-in column
expressions; turns are escaped before they are brought together by conversation.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written.  Every control string starts with ``<|``, which texts never
    hold once they are escaped."""

    turn: str = "<|turn|>"
    text: str = "<|text|>"
    end: str = "<|end|>"
    #: Roles that may follow each role; ``""`` is the start of a conversation.
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )
    #: Roles whose texts are learned.
    learned: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if not all(x.startswith("<|") and x.endswith("|>") for x in (self.turn, self.text, self.end)):
            raise ValueError("control strings must have the form <|...|>")


def escape(text: Column) -> Column:
    """Put one more backslash between ``<`` and ``|`` wherever only backslashes part them."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_conversations(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text; other columns are
    ignored).

    Returns ``conv_id``, ``segments`` (text and loss flag, in order), ``formatted`` (the
    segments' texts joined), ``valid`` and ``bad_turn`` (position of the first turn that may
    not follow the one before it, null if all may).  A conversation with a bad order is still
    formatted.  Null roles and texts are empty, null turns come first, turns with equal
    numbers are ordered by role and text, and repeated rows are repeated turns.  Rows with a
    null conv_id form one conversation.
    """
    template = template or ChatTemplate()
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    allowed = [f"{a}>{b}" for a, after in template.follows.items() for b in after]
    grouped = (
        turns.select("conv_id", F.struct("turn", role.alias("role"), escape(text).alias("text")).alias("row"))
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_list("row")).alias("rows"))
    )

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def written(row: Column) -> Column:
        head = F.concat(F.lit(template.turn), escape(row["role"]), F.lit(template.text))
        return F.array(segment(head, F.lit(False)), segment(row["text"], row["role"].isin(*template.learned)), segment(F.lit(template.end), F.lit(False)))

    def wrong(row: Column, i: Column) -> Column:
        before = F.when(i == 0, F.lit("")).otherwise(F.get(F.col("rows"), i - 1)["role"])
        return F.when(~F.concat(before, F.lit(">"), row["role"]).isin(allowed), i)

    return (
        grouped.select(
            "conv_id",
            F.flatten(F.transform("rows", written)).alias("segments"),
            F.array_min(F.transform("rows", wrong)).alias("bad_turn"),
        )
        .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))
        .select("conv_id", "segments", "formatted", F.col("bad_turn").isNull().alias("valid"), "bad_turn")
    )


def read_turns(formatted: Column, template: ChatTemplate | None = None) -> Column:
    """The turns (role, text) that a formatted conversation holds."""
    template = template or ChatTemplate()
    parts = F.split(formatted, "\\Q" + template.end + "\\E", -1)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, template.text, 1)
        start = F.char_length(role) + len(template.text) + 1
        return F.struct(
            unescape(F.substring(role, F.lit(len(template.turn) + 1), F.char_length(role))).alias("role"),
            unescape(F.substring(part, start, F.char_length(part))).alias("text"),
        )

    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def learned_text(segments: Column) -> Column:
    """The texts under the loss mask, as they were before formatting, joined in order."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Sizes and hashes of all formatted conversations, taken from the formatted output: what
    an audit compares with the source turns."""
    told = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    out = format_conversations(turns).withColumns({"learned": learned_text(F.col("segments")), "read": read_turns(F.col("formatted"))})
    return out.select(
        "conv_id",
        F.size("read").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        "valid",
        "bad_turn",
    )
