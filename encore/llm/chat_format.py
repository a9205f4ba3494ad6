"""Chat conversations as training text with a loss mask.

A turn's content is a list of typed parts.  A visitor flattens them in order:
text is escaped, and an image, audio or document part becomes a placeholder
whose reference and expanded token count are recorded beside the text.

A formatted turn is ``<|turn|>role`` and a line break, the content, ``<|end|>``
and a line break, so a conversation is the plain concatenation of its turns
and each turn can be formatted on its own, without gathering conversations.
Control strings inside texts (this format's and those of common chat
templates) get a backslash after their first character; one that already has
backslashes there gets one more, which makes the escape reversible.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from urllib.parse import unquote_plus

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTS = "array<struct<kind: string, text: string, reference: string, units: double>>"

#: Tokens that one unit of an attachment expands to: an image tile, a second of audio, a page of a document.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 800}

_CONTROL = r"(\||/?s>|/?INST\]|/?SYS>)"
_ESCAPE = r"([<\[])(\\*)" + _CONTROL
_UNESCAPE = r"([<\[])(\\*)\\" + _CONTROL
_TURN = re.compile(r"<\|turn\|>([^\n]*)\n(.*)<\|end\|>\n", re.DOTALL)


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPE, r"$1$2\\$3")


def unescape(text: str) -> str:
    return re.sub(_UNESCAPE, r"\1\2\3", text)


def text_parts(text: Column) -> Column:
    """Plain text as a list of one part; null is empty."""
    part = F.struct(F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"),
                    F.lit(None).cast("string").alias("reference"), F.lit(None).cast("double").alias("units"))
    return F.array(part).cast(PARTS)


def _content(parts: Column) -> Column:
    """All parts in order: escaped text, and a placeholder named after the kind for each attachment.

    Text is escaped when the next attachment or the end is reached, so a
    control string spread over neighbouring parts is escaped as well.
    """

    def visit(state: Column, part: Column) -> Column:
        placeholder = F.concat(F.lit("<|"), F.url_encode(F.coalesce(part["kind"], F.lit(""))), F.lit("|>"))
        is_text = part["kind"].eqNullSafe("text")
        return F.struct(
            F.when(is_text, state["done"]).otherwise(F.concat(state["done"], escape(state["text"]), placeholder)).alias("done"),
            F.when(is_text, F.concat(state["text"], F.coalesce(part["text"], F.lit("")))).otherwise("").alias("text"))

    start = F.struct(F.lit("").alias("done"), F.lit("").alias("text"))
    return F.aggregate(parts, start, visit, lambda state: F.concat(state["done"], escape(state["text"])))


def _expanded(part: Column) -> Column:
    rate = F.coalesce(*(F.when(part["kind"] == kind, F.lit(n)) for kind, n in UNIT_TOKENS.items()), F.lit(1))
    return F.struct(part["kind"].alias("kind"), part["reference"].alias("reference"),
                    F.ceil(F.coalesce(part["units"], F.lit(1.0)) * rate).cast("long").alias("tokens"))


def format_turns(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """conv_id, turn, role, formatted, loss_start, loss_length and attachments for rows of conv_id, turn, role, parts.

    The loss mask covers the content of ``learned_role``'s turns, in code
    points of ``formatted``.  A null list of parts is an empty text, a null
    role an empty name.
    """
    parts = F.coalesce("parts", F.array().cast(PARTS))
    head = F.concat(F.lit("<|turn|>"), F.url_encode(F.coalesce("role", F.lit(""))), F.lit("\n"))
    content = _content(parts)
    learned = F.coalesce(F.col("role") == learned_role, F.lit(False))
    return turns.select(
        "conv_id", "turn", "role",
        F.concat(head, content, F.lit("<|end|>\n")).alias("formatted"),
        F.when(learned, F.length(head)).alias("loss_start"),
        F.when(learned, F.length(content)).alias("loss_length"),
        F.transform(F.filter(parts, lambda p: ~p["kind"].eqNullSafe("text")), _expanded).alias("attachments"),
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back and digest each conversation.

    Returns conv_id, n_turns, turns_sha256 (role, line break, text, line break
    per turn), loss_chars and loss_sha256 (all text under the loss mask,
    unescaped) and formatted_chars.  Turns are taken in order as a stream, so a
    conversation of any length needs the memory of one batch.  Turns with the
    same number are ordered by their formatted text.
    """
    ordered = (formatted.select("conv_id", "turn", "formatted", "loss_start", "loss_length")
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted"))
    schema = T.StructType([ordered.schema["conv_id"], *(T.StructField(n, t) for n, t in (
        ("n_turns", T.LongType()), ("turns_sha256", T.StringType()), ("loss_chars", T.LongType()),
        ("loss_sha256", T.StringType()), ("formatted_chars", T.LongType())))])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_type, open_id, state = None, None, None

        def closed(rows: list) -> pa.RecordBatch:
            values = [(i, s[0], s[1].hexdigest(), s[2], s[3].hexdigest(), s[4]) for i, s in rows]
            columns = list(zip(*values)) or [()] * 6
            types = [id_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], schema.names)

        for batch in batches:
            id_type, done = batch["conv_id"].type, []
            for conv, _, text, start, length in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or conv != open_id:
                    if state is not None:
                        done.append((open_id, state))
                    open_id, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, content = _TURN.fullmatch(text).groups()
                state[0] += 1
                state[1].update(f"{unquote_plus(role)}\n{unescape(content)}\n".encode())
                state[4] += len(text)
                if start is not None:
                    learned = unescape(text[start:start + length])
                    state[2] += len(learned)
                    state[3].update(learned.encode())
            yield closed(done)
        if state is not None:
            yield closed([(open_id, state)])

    return ordered.mapInArrow(digest, schema)
