"""Conversations written as training text, and read back from it.

A message is a list of typed parts.  Text parts are written as they are, but for the
characters that could start a control string; image, audio and document parts become
placeholders in their place, and are recorded with their reference and the number of
tokens that a model puts there.  The mask of characters to learn from covers what the
assistant said.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS = "array<struct<kind: string, text: string, uri: string, units: bigint>>"
#: Tokens that a unit of an attachment takes: image tiles, audio seconds, document pages.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 600}
TURN_OPEN, TURN_CLOSE = "<turn>", "</turn>"
LEARNED_ROLE = "assistant"
#: Characters that control strings start with, and the escape character, first.
ESCAPES = (("&", "&amp;"), ("<", "&lt;"), ("[", "&lsqb;"))


def escaped(text: Column) -> Column:
    for plain, code in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    for plain, code in reversed(ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def text_part(text: Column) -> Column:
    """A message of one text part."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("uri"), F.lit(None).cast("bigint").alias("units"))).cast(PARTS)


def flattened(parts: Column) -> Column:
    """The message's text, with a placeholder such as [image] for each attachment."""
    placeholder = lambda p: F.concat(F.lit("["), F.regexp_replace(F.coalesce(p["kind"], F.lit("unknown")), r"[^a-z]", ""), F.lit("]"))
    written = lambda p: F.when(p["kind"] == "text", escaped(F.coalesce(p["text"], F.lit("")))).otherwise(placeholder(p))
    return F.coalesce(F.array_join(F.transform(parts, written), ""), F.lit(""))


def attachments(parts: Column) -> Column:
    """The message's other parts in order: kind, uri and expanded token count."""
    rates = F.create_map(*(F.lit(x) for pair in TOKENS_PER_UNIT.items() for x in pair))
    other = F.filter(F.coalesce(parts, F.array().cast(PARTS)), lambda p: ~p["kind"].eqNullSafe("text"))
    tokens = lambda p: F.coalesce(F.try_element_at(rates, F.coalesce(p["kind"], F.lit(""))) * F.greatest(p["units"], F.lit(1)), F.lit(1)).cast("bigint")
    return F.transform(other, lambda p: F.struct(p["kind"].alias("kind"), p["uri"].alias("uri"), tokens(p).alias("tokens")))


def formatted(turns: DataFrame) -> DataFrame:
    """One training text for each conversation of `turns` (conv_id, turn, role, parts).

    Turns follow `turn`, nulls first; equal ones follow role and text.  Returns conv_id,
    formatted, loss_spans (characters to learn from, as [start, end) from 0) and
    attachments (with the turn's place).  A null role or message is an empty one."""
    role = F.replace(escaped(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit("&NewLine;"))
    written = turns.select("conv_id", "turn", role.alias("role"), flattened(F.col("parts")).alias("text"), attachments(F.col("parts")).alias("other"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    head = F.concat(F.lit(TURN_OPEN), "role", F.lit("\n"))
    piece = F.concat(head, "text", F.lit(TURN_CLOSE))
    placed = written.select(
        "conv_id",
        F.row_number().over(order).alias("place"),
        piece.alias("piece"),
        (F.coalesce(F.sum(F.length(piece)).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + F.length(head)).alias("start"),
        F.length("text").alias("size"),
        (F.col("role") == LEARNED_ROLE).alias("learned"),
        "other",
    )
    span = F.when(F.col("learned"), F.struct("start", (F.col("start") + F.col("size")).alias("end")))
    other = F.when(F.size("other") > 0, F.struct("place", "other"))
    in_order = lambda column: F.array_sort(F.collect_list(column))
    return placed.groupBy("conv_id").agg(
        F.array_join(F.transform(in_order(F.struct("place", "piece")), lambda p: p["piece"]), "").alias("formatted"),
        in_order(span).alias("loss_spans"),
        in_order(other).alias("attachments"),
    )


def turns_of(text: Column) -> Column:
    """The turns (role, text) of a formatted conversation, as they were given."""
    pieces = F.filter(F.split(text, TURN_CLOSE), lambda p: p != "")
    role = lambda p: unescaped(F.replace(F.substring_index(F.substr(p, F.lit(len(TURN_OPEN) + 1)), "\n", 1), F.lit("&NewLine;"), F.lit("\n")))
    said = lambda p: unescaped(F.substr(p, F.locate("\n", p) + 1))
    return F.transform(pieces, lambda p: F.struct(role(p).alias("role"), said(p).alias("text")))


def digests(conversations: DataFrame) -> DataFrame:
    """Check sums of what formatted conversations hold, read back from their text.

    Returns conv_id, n_turns, turns_sha256 (role, newline, text, newline for each turn),
    loss_chars and loss_sha256 (all text under the mask, unescaped) and formatted_chars."""
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    masked = F.transform("loss_spans", lambda s: unescaped(F.substr(F.col("formatted"), (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))
    read = conversations.select("conv_id", "formatted", turns_of(F.col("formatted")).alias("turns"), F.array_join(masked, "").alias("learned"))
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(whole.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
