"""Conversations as training text, with turns marked and texts escaped reversibly.

Template, in which neighbouring turns of one role share a block:

    <s>[ROLE]user[/ROLE][TEXT]Hello[/TEXT][TEXT]Anyone?[/TEXT]</s>
    <s>[ROLE]assistant[/ROLE][LOSS]Hi.[/LOSS]</s>

(without the line break).  What stands between ``[LOSS]`` and ``[/LOSS]`` is
the text a model is trained on.  A control string inside a role or text gets a
backslash after its first character; one that has backslashes there gets one
more, so taking one away restores every text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"
# Control strings: those of the template, and the instruction marks that common chat models read.
CONTROLS = r"/?(?:s>|(?:ROLE|TEXT|LOSS|INST)\])"
ESCAPE = (rf"([<\[])(\\*)({CONTROLS})", r"$1\\$2$3")
UNESCAPE = (rf"([<\[])\\(\\*)({CONTROLS})", r"$1$2$3")


def _replaced(text: Column, rule: tuple[str, str]) -> Column:
    return F.regexp_replace(text, F.lit(rule[0]), F.lit(rule[1]))


def format_conversations(rows: DataFrame) -> DataFrame:
    """``(conv_id, formatted)``, one row per conversation of ``rows(conv_id, turn, role, text)``.

    Turns are sorted by number, then role, then text, so ties and repeated
    rows come out alike on every run; null numbers come first.  A null text
    or role is written as an empty one, and rows without a conversation id
    form one conversation.  An empty table gives no rows; further columns are
    ignored.  A conversation must fit into one row, as its text does.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def piece(t: Column, i: Column) -> Column:
        opens = (i == 0) | (F.get("turns", i - 1)["role"] != t["role"])
        closes = (i == F.size("turns") - 1) | (F.get("turns", i + 1)["role"] != t["role"])
        text, trained = _replaced(t["text"], ESCAPE), t["role"] == TRAINED_ROLE
        return F.concat(
            F.when(opens, F.concat(F.lit("<s>[ROLE]"), _replaced(t["role"], ESCAPE), F.lit("[/ROLE]"))).otherwise(""),
            F.when(trained, F.concat(F.lit("[LOSS]"), text, F.lit("[/LOSS]")))
             .otherwise(F.concat(F.lit("[TEXT]"), text, F.lit("[/TEXT]"))),
            F.when(closes, "</s>").otherwise(""))

    return turns.select("conv_id", F.array_join(F.transform("turns", piece), "").alias("formatted"))


def read_turns(formatted: Column) -> Column:
    """The turns ``array<struct<role, text>>`` that a formatted conversation was made from, unescaped."""
    blocks = F.filter(F.split(formatted, "</s>"), lambda b: b != "")

    def turns(block: Column) -> Column:
        role = _replaced(F.regexp_extract(block, r"(?s)^<s>\[ROLE\](.*?)\[/ROLE\]", 1), UNESCAPE)
        texts = F.regexp_extract_all(block, F.lit(r"(?s)\[(?:TEXT|LOSS)\](.*?)\[/(?:TEXT|LOSS)\]"), F.lit(1))
        return F.transform(texts, lambda t: F.struct(role.alias("role"), _replaced(t, UNESCAPE).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def read_trained_texts(formatted: Column) -> Column:
    """The unescaped texts under the loss mask, in order."""
    marked = F.regexp_extract_all(formatted, F.lit(r"(?s)\[LOSS\](.*?)\[/LOSS\]"), F.lit(1))
    return F.transform(marked, lambda t: _replaced(t, UNESCAPE))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format ``rows`` and describe each conversation by what its formatted text reads back as."""
    read = format_conversations(rows).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        F.array_join(read_trained_texts(F.col("formatted")), "").alias("trained"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"), "formatted")
