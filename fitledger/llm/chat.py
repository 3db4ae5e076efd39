r"""Chat formatting by prefix and target.

Every assistant turn becomes an example of its own: all turns before it are the context, and only
the reply is trained on.  Turns that follow the last reply make one more example without a target,
so that no turn is lost.

A turn reads `### role: text</turn>` and a line feed.  In roles and texts a backslash goes before
`\`, `#` and `:`, and `</` becomes `<\/`, so no text can pass for a mark and each can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "</turn>\n"


def escaped(text: Column) -> Column:
    out = F.coalesce(text, F.lit(""))
    for plain, safe in (("\\", "\\\\"), ("#", "\\#"), (":", "\\:"), ("</", "<\\/")):
        out = F.replace(out, F.lit(plain), F.lit(safe))
    return out


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\#:/])", "$1")


def reply_examples(conversations: DataFrame, target_role: str = "assistant", conv_id: str = "conv_id", turn: str = "turn",
                   role: str = "role", text: str = "text") -> DataFrame:
    """conv_id, example (1, 2, ...), text, loss_start (0-based) and loss_chars for each reply.

    Null roles and texts count as empty.  Turns with the same number follow each other by role and
    text, repeated rows stay, and rows without a conv_id are one conversation.  The last example
    holds the whole conversation, so a conversation must fit into a task's memory.
    """
    said = F.struct(F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
                    F.coalesce(F.col(text), F.lit("")).alias("text"))
    turns = conversations.groupBy(F.col(conv_id).alias("conv_id")).agg(F.sort_array(F.collect_list(said)).alias("turns"))
    formatted = F.transform("turns", lambda t: F.concat(F.lit("### "), escaped(t["role"]), F.lit(": "), escaped(t["text"]), F.lit(END)))
    turns = turns.select("conv_id", formatted.alias("parts"), F.transform("turns", lambda t: escaped(t["text"])).alias("texts"),
                         F.transform("turns", lambda t: t["role"] == target_role).alias("replies"))
    ends = F.filter(F.sequence(F.lit(1), F.size("parts")), lambda i: (i == F.size("parts")) | F.element_at("replies", i))
    rows = turns.select("*", F.posexplode(ends).alias("at", "end"))
    loss = F.when(F.element_at("replies", F.col("end")), F.char_length(F.element_at("texts", F.col("end")))).otherwise(0)
    rows = rows.select("conv_id", (F.col("at") + 1).alias("example"), F.array_join(F.slice("parts", F.lit(1), F.col("end")), "").alias("text"),
                       loss.alias("loss_chars"))
    return rows.select("conv_id", "example", "text", (F.char_length("text") - len(END) - F.col("loss_chars")).alias("loss_start"), "loss_chars")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted example."""
    turn = r"(?s)^### ((?:[^:\\]|\\.)*): (.*)$"
    parts = F.filter(F.split(formatted, END), lambda p: p != "")
    return F.transform(parts, lambda p: F.struct(unescaped(F.regexp_extract(p, turn, 1)).alias("role"),
                                                 unescaped(F.regexp_extract(p, turn, 2)).alias("text")))


def read_back(examples: DataFrame) -> DataFrame:
    """Per conversation, what its examples say: turns, and the text under the loss mask, in order."""
    masked = F.substring("text", F.col("loss_start") + 1, F.col("loss_chars"))
    said = examples.select("conv_id", "example", "text", unescaped(masked).alias("loss"), F.char_length("text").alias("chars"))
    return said.groupBy("conv_id").agg(
        read_turns(F.max_by("text", "example")).alias("turns"),
        F.array_join(F.sort_array(F.collect_list(F.struct("example", "loss"))).getField("loss"), "").alias("loss_text"),
        F.sum("chars").alias("formatted_chars"))
