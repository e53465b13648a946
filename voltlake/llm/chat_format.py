"""Chat formatting of typed content parts.

Everything here is DataFrame expressions.  Each turn's parts are visited in
order: text is written with its control strings escaped, and an image, audio or
document part becomes a placeholder while its reference and the number of
tokens it expands to are recorded.  The result is one training string per
conversation with the spans that the loss covers: the assistant's texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

TURN, BODY, END = "<|turn|>", "<|body|>", "<|end|>"
LEARNED_ROLE = "assistant"

#: Tokens that one unit of an attachment expands to: an image, a second of audio, a document page.
TOKENS_PER_UNIT = {"image": 576, "audio": 25, "document": 800}

PARTS = "array<struct<kind:string,text:string,ref:string,units:double>>"

# Control strings of this and other common templates start with one of these;
# "~" after the first character marks an escaped one, and each escape adds one.
_AFTER = r"(?=\||/?s>|/?INST\])"


def escaped(text: Column) -> Column:
    """``text`` without any control string; :func:`unescaped` restores it exactly."""
    return F.regexp_replace(text, r"(<|\[)(~*)" + _AFTER, "$1~$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(<|\[)~(~*)" + _AFTER, "$1$2")


def text_parts(text: Column) -> Column:
    """A parts column that holds one text; a null text is empty."""
    return F.array(F.struct(F.lit("text").alias("kind"), F.coalesce(text.cast("string"), F.lit("")).alias("text"),
                            F.lit(None).cast("string").alias("ref"), F.lit(None).cast("double").alias("units"))).cast(PARTS)


def _placeholder(part: Column) -> Column:
    """Unknown kinds are named in their placeholder too; a kind named like a mark of the template gets a ``_``."""
    name = F.regexp_replace(part.kind, r"[^\w-]", "_")
    return F.concat(F.lit("<|"), name, F.when(name.isin(*[mark[2:-2] for mark in (TURN, BODY, END)]), "_").otherwise(""), F.lit("|>"))


def _visit(parts: Column) -> Column:
    """All parts as one string.

    Neighbouring texts are escaped together, as a control string may begin in one and end in the next.
    """
    start = F.struct(F.lit("").alias("done"), F.lit("").alias("open"))
    return F.aggregate(
        parts, start,
        lambda seen, part: F.when(
            F.coalesce(part.kind, F.lit("text")) == "text",
            F.struct(seen.done.alias("done"), F.concat(seen.open, F.coalesce(part["text"], F.lit(""))).alias("open")),
        ).otherwise(F.struct(F.concat(seen.done, escaped(seen.open), _placeholder(part)).alias("done"), F.lit("").alias("open"))),
        lambda seen: F.concat(seen.done, escaped(seen.open)))


def _expanded(part: Column) -> Column:
    rate = F.lit(0)
    for kind, tokens in TOKENS_PER_UNIT.items():
        rate = F.when(part.kind == kind, F.lit(tokens)).otherwise(rate)
    return F.ceil(F.coalesce(part.units, F.lit(1.0)) * rate).cast("long")


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         parts: str = "parts") -> DataFrame:
    """One row per conversation: ``formatted``, ``loss_spans`` and ``attachments``.

    Rows are ordered by turn; rows of the same turn by role, then content.
    Null roles and texts are empty.  ``loss_spans`` has the start (from 0) and
    length, in characters, of every assistant text.  ``attachments`` lists kind,
    reference, expanded token count and turn order of the other parts.
    """
    name = F.coalesce(F.col(role).cast("string"), F.lit(""))
    content = F.coalesce(F.col(parts), F.array().cast(PARTS))
    rows = turns.select(
        F.col(conversation), F.col(turn).alias("_turn"), name.alias("_role"),
        F.concat(F.lit(TURN), escaped(name), F.lit(BODY)).alias("_head"),
        _visit(content).alias("_body"),
        F.transform(F.filter(content, lambda p: p.kind != "text"),
                    lambda p: F.struct(p.kind.alias("kind"), p.ref.alias("ref"), _expanded(p).alias("tokens"))).alias("_attached"))
    order = Window.partitionBy(conversation).orderBy("_turn", "_role", "_body", F.to_json("_attached"))
    size = F.char_length("_head") + F.char_length("_body") + len(END)
    rows = rows.withColumn("_place", F.row_number().over(order)) \
        .withColumn("_start", F.sum(size.cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0)) - len(END)
                    - F.char_length("_body"))
    row = F.struct("_place", F.concat("_head", "_body", F.lit(END)).alias("text"), (F.col("_role") == LEARNED_ROLE).alias("learned"),
                   F.col("_start").alias("start"), F.char_length("_body").cast("long").alias("length"),
                   F.col("_attached").alias("attached"))
    return rows.groupBy(conversation).agg(F.array_sort(F.collect_list(row)).alias("_rows")).select(
        conversation,
        F.array_join(F.transform("_rows", lambda r: r["text"]), "").alias("formatted"),
        F.transform(F.filter("_rows", lambda r: r.learned),
                    lambda r: F.struct(r.start.alias("start"), r.length.alias("length"))).alias("loss_spans"),
        F.flatten(F.transform("_rows", lambda r: F.transform(r.attached, lambda a: F.struct(
            r["_place"].alias("turn"), a.kind.alias("kind"), a.ref.alias("ref"), a.tokens.alias("tokens"))))).alias("attachments"))


def read_turns(formatted: Column) -> Column:
    """Role and text of every turn, read back from a formatted string.

    Placeholders of attachments stay in the text as they are.
    """
    pieces = F.filter(F.split(formatted, r"<\|turn\|>"), lambda piece: piece != "")
    return F.transform(pieces, lambda piece: F.struct(
        unescaped(F.substring_index(piece, BODY, 1)).alias("role"),
        unescaped(F.regexp_replace(F.regexp_replace(piece, r"(?s)\A.*?<\|body\|>", ""), r"<\|end\|>\z", "")).alias("text")))


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(spans, lambda s: unescaped(
        F.substring(formatted, (s.start + 1).cast("int"), s.length.cast("int")))), "")


def digest_conversations(formatted: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Counts and checksums of what can be read back from each formatted conversation."""
    rows = formatted.withColumn("_turns", read_turns(F.col("formatted"))) \
        .withColumn("_loss", read_loss_text(F.col("formatted"), F.col("loss_spans")))
    lines = F.array_join(F.transform("_turns", lambda t: F.concat(t.role, F.lit("\n"), t["text"], F.lit("\n"))), "")
    return rows.select(
        conversation, F.size("_turns").cast("long").alias("n_turns"), F.sha2(F.encode(lines, "UTF-8"), 256).alias("turns_sha256"),
        F.char_length("_loss").cast("long").alias("loss_chars"), F.sha2(F.encode(F.col("_loss"), "UTF-8"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
