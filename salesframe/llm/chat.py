"""Turn conversations into training text with a mask of what the model should learn.

A template says, for each role, which pieces of text a turn becomes and which
of them count towards the loss. A table of roles says who may speak after whom.
Control strings inside a role or a text are escaped so that they can be told
from the template's own, and so that ``unescape`` gives back the original.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
ESCAPE, UNESCAPE = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")
SEGMENTS = "array<struct<text:string,loss:boolean>>"


@dataclass(frozen=True)
class Template:
    """``turn`` holds (text, loss) pieces, where {role} and {text} stand for the turn's own.

    ``roles`` may replace it for single roles. ``follows`` gives, for each role
    and for the start of a conversation (""), the roles that may come next.
    """

    turn: tuple[tuple[str, bool], ...] = ((OPEN + "{role}\n", False), ("{text}", False), (CLOSE + "\n", False))
    roles: dict[str, tuple[tuple[str, bool], ...]] = field(
        default_factory=lambda: {"assistant": ((OPEN + "assistant\n", False), ("{text}", True), (CLOSE + "\n", False))}
    )
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )


CHAT = Template()


def escape(text: str) -> str:
    """Put a backslash, or one more, between each < and | that follow each other."""
    return ESCAPE.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return UNESCAPE.sub(r"<\1|", text)


def _role_line(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role_of(line: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(line))


def _segments(pieces: tuple[tuple[str, bool], ...], role: str, text: str) -> list[dict]:
    own = {"{role}": role, "{text}": text}
    return [{"text": re.sub(r"\{(role|text)\}", lambda m: own[m[0]], piece), "loss": loss} for piece, loss in pieces]


def format_chats(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """One row per turn: conv_id, place in the conversation from 0, its segments, and whether it may stand there.

    ``turns`` holds conv_id, turn, role and text. Turns go by ``turn``, NULL
    first, and by role and text where that ties; repeated rows are turns of
    their own. A NULL role or text counts as empty. Turns out of order are
    marked, not dropped.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    allowed = [F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, after in template.follows.items() for b in after]
    step = F.struct(F.coalesce(F.lag("role").over(order), F.lit("")).alias("a"), F.col("role").alias("b"))
    placed = rows.select("conv_id", (F.row_number().over(order) - 1).alias("place"), "role", "text", step.alias("step"))
    checked = placed.withColumn("in_order", F.array_contains(F.array(*allowed), F.col("step"))).drop("step")
    kind = turns.schema["conv_id"].dataType.simpleString()

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))
        for batch in batches:
            turns = zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())
            filled = [_segments(template.roles.get(role, template.turn), _role_line(role), escape(text)) for role, text in turns]
            columns = [batch.column(0), batch.column(1), pa.array(filled, segment), batch.column(4)]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "place", "segments", "in_order"])

    return checked.mapInArrow(fill, f"conv_id {kind}, place int, segments {SEGMENTS}, in_order boolean")


def read_chats(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back and describe each conversation.

    Returns conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed
    for every turn), loss_chars and loss_sha256 (of the text under the loss
    mask, as it was before escaping), formatted_chars and in_order. Turns
    stream through the digests, so a conversation may be of any length.
    """
    kind = formatted.schema["conv_id"].dataType.simpleString()
    fields = f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint, in_order boolean"
    names = [x.split(" ")[0] for x in fields.split(", ")]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, first = None, True
        for batch in batches:
            done = []
            for conv, segments, in_order in zip(*(batch.column(k).to_pylist() for k in (0, 2, 3))):
                if first or conv != now[0]:
                    if not first:
                        done.append(_described(now))
                    now, first = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0, True], False
                whole = "".join(x["text"] for x in segments)
                role, _, rest = whole.removeprefix(OPEN).partition("\n")
                text = unescape(rest.removesuffix(CLOSE + "\n"))
                learned = "".join(unescape(x["text"]) for x in segments if x["loss"])
                now[1] += 1
                now[2].update(f"{_role_of(role)}\n{text}\n".encode())
                now[3] += len(learned)
                now[4].update(learned.encode())
                now[5] += len(whole)
                now[6] &= in_order
            yield _table(done, batch.schema.field(0).type)
        if not first:
            yield _table([_described(now)], batch.schema.field(0).type)

    def _described(x: list) -> list:
        return [*x[:2], x[2].hexdigest(), x[3], x[4].hexdigest(), *x[5:]]

    def _table(rows: list[list], conv: pa.DataType) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, [conv, *kinds])], names)

    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(digest, fields)
