"""Chat transcripts as one training string per conversation, with a loss mask.

Turns are put in order per conversation, merged where neighbours have the same role,
collected and joined to one string, all as Spark expressions.  Where a role changes and where
each text starts are worked out before collecting, so time grows with the number of turns.
A block reads

    <|im_start|>role<|im_sep|>text<|im_part|>next text of the same role<|im_end|>

Control strings inside roles and texts get a backslash after their first character
(``<|`` becomes ``<\\|``, ``</s>`` becomes ``<\\/s>``); one that is already there gets one
more, so :func:`unescape` restores any text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, SEP, PART, END = "<|im_start|>", "<|im_sep|>", "<|im_part|>", "<|im_end|>"
#: Code points of the parts in which a long string is searched.
CUT = 1024
#: What follows the first character of a control string of common chat templates.
_REST = r"(?=\||/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _REST, "$1$2")


def format_chats(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                 role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its id, ``formatted`` and ``loss_spans``.

    ``loss_spans`` marks every assistant text (not the control strings around it).  Null
    roles and texts count as empty.  Turns go by number, null first; equal numbers by role
    and text.  Repeated rows are turns of their own.  An empty table gives no rows.
    """
    order = Window.partitionBy("_id").orderBy("turn", "role", "text")
    rows = turns.select(F.col(conversation).alias("_id"), F.col(turn).alias("turn"),
                        F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    opens = F.coalesce(F.lag("role").over(order) != F.col("role"), F.lit(True))
    closes = F.coalesce(F.lead("role").over(order) != F.col("role"), F.lit(True))
    rows = rows.select(
        "_id", F.row_number().over(order).alias("number"), (F.col("role") == "assistant").alias("loss"),
        F.when(opens, F.concat(F.lit(START), escape(F.col("role")), F.lit(SEP))).otherwise(PART).alias("before"),
        escape(F.col("text")).alias("text"), F.when(closes, END).otherwise("").alias("after"))
    size = F.sum(F.length("before") + F.length("text") + F.length("after")).over(
        Window.partitionBy("_id").orderBy("number"))
    piece = F.struct("number", F.concat("before", "text", "after").alias("text"), "loss",
                     (size - F.length("text") - F.length("after")).alias("start"),
                     F.length("text").cast("bigint").alias("length"))
    return (rows.select("_id", piece.alias("piece"))
            .groupBy("_id").agg(F.sort_array(F.collect_list("piece")).alias("pieces"))
            .select(F.col("_id").alias(conversation), F.array_join("pieces.text", "").alias("formatted"),
                    F.transform(F.filter("pieces", lambda p: p["loss"]),
                                lambda p: F.struct(p["start"].alias("start"), p["length"].alias("length")))
                    .alias("loss_spans")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: array of (role, text)."""
    def control(s: str) -> str:
        return s.replace("|", r"\|")

    def turns(block: Column) -> Column:
        role = F.substring_index(F.substring(block, F.lit(len(START) + 1), F.length(block)), SEP, 1)
        texts = F.substring(block, F.length(role) + len(START) + len(SEP) + 1, F.length(block))
        return F.transform(F.split(texts, control(PART)), lambda t: F.struct(
            unescape(role).alias("role"), unescape(t).alias("text")))

    blocks = F.split(formatted, control(END))
    return F.flatten(F.transform(F.slice(blocks, F.lit(1), F.size(blocks) - 1), turns))


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, as it was before formatting.

    The string is cut into equal parts once, so that no span is looked up from its beginning.
    """
    def marked(parts: Column, span: Column) -> Column:
        skip = (span["start"] % CUT).cast("int")
        near = F.slice(parts, F.floor(span["start"] / CUT).cast("int") + 1,
                       F.ceil((skip + span["length"]) / CUT).cast("int"))
        return F.substring(F.array_join(near, ""), skip + 1, span["length"].cast("int"))

    parts = F.regexp_extract_all(formatted, F.lit(f"(?s).{{1,{CUT}}}"), F.lit(0))
    return F.transform(F.array(parts), lambda p: F.array_join(
        F.transform(spans, lambda s: unescape(marked(p, s))), ""))[0]


def chat_digests(turns: DataFrame) -> DataFrame:
    """What each formatted conversation holds, read back from the output.

    Counts and SHA-256 digests of its turns and of the text under its loss mask: a cheap
    proof, for a whole corpus, that formatting lost nothing.
    """
    read = (format_chats(turns)
            .withColumn("turns", read_turns(F.col("formatted")))
            .withColumn("loss", loss_text(F.col("formatted"), F.col("loss_spans"))))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
