"""Chat training text: whole conversations as one marked string each, with a
loss mask that covers what the assistant says.

    <|start|>user<|text|>Hi<|next|>Anyone there?<|end|><|start|>assistant<|text|>Yes.<|end|>

Adjacent turns of one role share a block. Control strings that occur inside
texts get a backslash after their first character, one more than they had, so
that nothing in a text can pass for a mark and reading back restores it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, NEXT, END = "<|start|>", "<|text|>", "<|next|>", "<|end|>"
ASSISTANT = "assistant"

# What may not appear in a text as it is: this template's marks (all begin with
# "<|") and the sentence and instruction marks of other common templates.
_PLAIN = r"([<\[])(\\*)(\||/?s>|/?INST\])"
_ESCAPED = r"([<\[])(\\*)\\(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(_PLAIN), F.lit(r"$1$2\\$3"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(_ESCAPED), F.lit("$1$2$3"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``: ``segments``, an array of (``chars``,
    ``trained``), and ``formatted``, their concatenation. ``trained`` is the
    loss mask: it holds for the assistant's texts and for nothing else.

    Turns are ordered by ``turn``, then role and text; nulls come first. Null
    roles and texts count as empty, repeated rows are repeated turns, and rows
    with a null conv_id form one conversation."""
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(said)).alias("turns"))

    def segments(turn: Column, i: Column) -> Column:
        before = F.when(i > 0, F.get("turns", i - 1)["role"])
        mark = F.when(before == turn["role"], F.lit(NEXT)).otherwise(F.concat(
            F.when(i > 0, F.lit(END)).otherwise(""), F.lit(START), escape(turn["role"]), F.lit(TEXT)))
        return F.array(_segment(mark, F.lit(False)), _segment(escape(turn["text"]), turn["role"] == ASSISTANT))

    marked = F.concat(F.flatten(F.transform("turns", segments)), F.array(_segment(F.lit(END), F.lit(False))))
    return ordered.select("conv_id", marked.alias("segments")).withColumn(
        "formatted", F.array_join(F.transform("segments", lambda s: s["chars"]), ""))


def _segment(chars: Column, trained: Column) -> Column:
    return F.struct(chars.alias("chars"), F.coalesce(trained, F.lit(False)).alias("trained"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns that a formatted conversation was made from."""
    def block(chars: Column) -> Column:
        halves = F.split(F.substring(chars, 1, F.length(chars) - len(END)), r"<\|text\|>")
        return F.transform(F.split(F.get(halves, F.lit(1)), r"<\|next\|>"), lambda text: F.struct(
            unescape(F.get(halves, F.lit(0))).alias("role"), unescape(text).alias("text")))

    blocks = F.split(formatted, r"<\|start\|>")
    return F.flatten(F.transform(F.slice(blocks, 2, F.size(blocks)), block))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What a reader gets back from formatted conversations, as counts and digests."""
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(
        F.filter("segments", lambda s: s["trained"]), lambda s: unescape(s["chars"])), "")
    return (formatted.withColumns({"turns": read_turns(F.col("formatted")), "learned": learned})
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
