"""Conversations as one training text, with the parts that carry the loss marked.

The whole format is built from Spark expressions: the turns of a conversation are
collected and sorted, neighbouring turns of one role share a block, and the blocks are
joined to

    <|im_start|>role\\ntext<|im_sep|>next text of the same role<|im_end|>\\n

Texts and roles may hold the marks themselves. A backslash is doubled and ``<|`` becomes
``<\\|``, so no mark can arise from a text, and reading undoes both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Stands for a new line inside a role.
NEW_LINE = "<|nl|>"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def format_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """``conv_id`` and ``segments`` (array of ``text, loss``), one row per conversation.

    The segments' texts one after the other are the formatted conversation; those with
    ``loss`` are the texts of ``loss_role``. Turns are ordered by ``turn`` (NULL first),
    equal turns by role and text, and repeated rows stay. NULL roles and texts are
    empty. Rows without ``conv_id`` form one conversation. Other columns are ignored.
    """
    role = F.replace(escape(F.coalesce(F.col("role").cast("string"), F.lit(""))), F.lit("\n"), F.lit(NEW_LINE))
    text = escape(F.coalesce(F.col("text").cast("string"), F.lit("")))
    ordered = turns.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct(F.coalesce(F.col("turn").cast("long"), F.lit(-(2**63))).alias("turn"),
                                             role.alias("role"), text.alias("text")))).alias("turns"))
    before = F.concat(F.array(F.lit(None).cast("string")), F.transform("turns", lambda t: t["role"]))
    def segments(pair: Column) -> Column:
        turn, last = pair["turns"], pair["before"]
        opening = F.concat(F.when(last.isNull(), "").otherwise(f"{END}\n"), F.lit(START), turn["role"], F.lit("\n"))
        mark = F.when(last == turn["role"], SEPARATOR).otherwise(opening)
        return F.array(F.struct(mark.alias("text"), F.lit(False).alias("loss")),
                       F.struct(turn["text"].alias("text"), (turn["role"] == loss_role).alias("loss")))

    # A new role closes the last block and opens one.
    paired = ordered.select("conv_id", F.arrays_zip(F.col("turns"), F.slice(before, 1, F.size("turns")).alias("before")).alias("pairs"))
    closing = F.array(F.struct(F.lit(f"{END}\n").alias("text"), F.lit(False).alias("loss")))
    return paired.select("conv_id", F.concat(F.flatten(F.transform("pairs", segments)), closing).alias("segments"))


def formatted_text(segments: Column | str) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column | str) -> Column:
    """What the model learns to say, unescaped, without anything between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: array of ``role, text``."""
    blocks = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda b: b != "")

    def turns(block: Column) -> Column:
        head = F.substring_index(block, "\n", 1)
        role = unescape(F.replace(F.substr(head, F.lit(len(START) + 1)), F.lit(NEW_LINE), F.lit("\n")))
        texts = F.split(F.substr(block, F.length(head) + 2), r"<\|im_sep\|>")
        return F.transform(texts, lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: their number of turns, the SHA-256 of
    ``role\\ntext\\n`` of all turns, length and SHA-256 of the text under the loss,
    and the length of the whole."""
    read = formatted.select("conv_id", formatted_text("segments").alias("formatted"), loss_text("segments").alias("loss"))
    turns = read.select("*", read_turns(F.col("formatted")).alias("turns"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
