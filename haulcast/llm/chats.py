"""Chat formatting with SQL functions: turn order, control strings, and which text to train on.

Each conversation becomes one text made of segments, each with a flag that
says whether the model learns from it. A :class:`ChatTemplate` declares the
strings around a turn, the roles that are trained on, and which role may
follow which. The order is checked by a state machine over the roles.

Inside texts, a control string gets a backslash after its first character, on
top of any backslashes already there, so it can never be taken for a mark and
comes back unchanged. Other text is left as it is.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CONTROL = r"<(\\*/?turn)"
_ESCAPED = r"<\\(\\*/?turn)"
CLOSE = "\n</turn>\n"


@dataclass(frozen=True)
class ChatTemplate:
    """What stands around a turn, what is trained on, and what may follow what ("" is the start)."""

    trained_roles: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, r"<$1")


def _order_is_valid(roles: Column, template: ChatTemplate) -> Column:
    """Run the machine over the roles: the state is the last role, or null once a turn was out of order."""
    allowed = F.array(*(F.lit(f"{before}>{role}") for before, roles_after in template.follows.items() for role in roles_after))
    end = F.aggregate(
        roles, F.lit(""), lambda state, role: F.when(F.array_contains(allowed, F.concat(state, F.lit(">"), role)), role)
    )
    return end.isNotNull()


def format_chats(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Format rows of (conv_id, turn, role, text) as one row per conv_id.

    Returns conv_id, ``segments`` (array of text and ``trained``), ``formatted``
    (all segments joined) and ``valid_order``. Turns are ordered by turn (null
    first), then role and text; repeated rows are repeated turns. A null text
    or role is empty. Rows without conv_id form one conversation. Chats out of
    order are formatted like others and only marked. Other columns are ignored.
    """
    template = template or ChatTemplate()
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segments(t: Column) -> Column:
        marks = F.concat(F.lit("<turn "), F.url_encode(t["role"]), F.lit(">\n"))
        parts = ((marks, F.lit(False)), (escape(t["text"]), t["role"].isin(*template.trained_roles)), (F.lit(CLOSE), F.lit(False)))
        return F.array(*(F.struct(text.alias("text"), trained.alias("trained")) for text, trained in parts))

    return (
        chats.withColumn("segments", F.flatten(F.transform("turns", segments)))
        .withColumn("formatted", F.array_join("segments.text", ""))
        .select("conv_id", "segments", "formatted", _order_is_valid(F.col("turns.role"), template).alias("valid_order"))
    )


def read_turns(formatted: Column | str) -> Column:
    """The turns of a formatted chat: array of (role, text), as they were before formatting."""
    formatted = F.col(formatted) if isinstance(formatted, str) else formatted
    chunks = F.split(formatted, CLOSE)
    head = r"(?s)^<turn ([^>]*)>\n(.*)$"
    return F.transform(
        F.slice(chunks, 1, F.size(chunks) - 1),
        lambda chunk: F.struct(
            F.url_decode(F.regexp_extract(chunk, head, 1)).alias("role"), unescape(F.regexp_extract(chunk, head, 2)).alias("text")
        ),
    )


def trained_text(segments: Column | str) -> Column:
    """All text that the model learns from, in order, with nothing between."""
    segments = F.col(segments) if isinstance(segments, str) else segments
    return F.array_join(F.transform(F.filter(segments, lambda s: s["trained"]), lambda s: unescape(s["text"])), "")
