"""Conversations as training windows of a limited token budget.

Running sums of the turns' tokens cut a conversation into spans that begin and
end between turns. Each span becomes a window that starts with the system turn
and the last turns before the span. Only the span's own assistant turns are
trained on, so each is a target once, however often it is repeated as history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET = 2048
END = "<|end|>"
# Strings that chat models read as control marks. One in a text gets a backslash
# behind its first character, and one that already has backslashes gets one more.
_MARKS = r"(\||/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _MARKS, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _MARKS, r"$1$2$3")


def estimated_tokens(text: Column) -> Column:
    """A token for every two bytes, and four for the marks around a turn.

    Words of two letters or more never take more in usual vocabularies. Texts of rare
    characters can, up to a token for each byte: count those by their own rule."""
    return F.ceil(F.octet_length(text) / 2) + 4


def format_windows(turns: DataFrame, budget: int = BUDGET, tokens=estimated_tokens) -> DataFrame:
    """``conv_id, window, n_tokens, segments`` of the conversations in
    ``turns`` (``conv_id, turn, role, text``).

    A window's text is its segments' ``text`` joined; ``loss`` marks what is
    trained on and ``repeated`` what an earlier window held already. ``tokens``
    turns a text column into a token count. A leading system turn comes off the
    budget first, in its real size. Two thirds of what is left are for new turns;
    history gets what they leave, up to a quarter of the budget. A turn that is
    too long for its share has no other new turns beside it. Only a window whose
    new turns leave no room for the system turn goes without it, and only a
    single turn longer than the budget exceeds the budget. Turns are ordered by
    ``turn``, then role and text, so repeated rows stay turns of their own. Null
    roles and texts count as empty, a null ``conv_id`` is a conversation like
    any other, and other columns are not read.
    """
    text, role = (F.coalesce(c, F.lit("")) for c in ("text", "role"))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    conversation = Window.partitionBy("conv_id")

    # A system turn takes no part in the cutting: the room it leaves is cut.
    leads = (F.col("at") == 1) & (F.col("role") == "system")
    room = F.lit(budget) - F.col("system")
    cell = F.floor(F.when(room >= 3, room).otherwise(budget) / 3)
    summed = (rows.withColumn("tokens", tokens(F.col("text")).cast("long"))
              .withColumn("at", F.row_number().over(order))
              .withColumn("system", F.coalesce(F.max(F.when(leads, F.col("tokens"))).over(conversation), F.lit(0)))
              .withColumn("size", F.when(leads, 0).otherwise(F.col("tokens")))
              .withColumn("stop", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("start", F.col("stop") - F.col("size"))
              .withColumn("key", F.struct(F.floor(F.col("start") / cell).alias("cell"), F.when(
                  F.col("size") > cell, F.col("at")).alias("alone"))))
    behind_system = (F.col("at") == 2) & (F.col("system") > 0)
    new_span = F.when(behind_system, F.col("tokens") > room).otherwise(
        F.lag("key").over(order).isNotNull() & ~F.col("key").eqNullSafe(F.lag("key").over(order)))
    spans = (summed.withColumn("new_span", new_span.cast("int"))
             .withColumn("span", F.sum("new_span").over(order.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("last", F.max("span").over(conversation))
             .withColumn("span_stop", F.max("stop").over(Window.partitionBy("conv_id", "span"))))

    to_end = F.col("span_stop") - F.col("start")
    recent = (to_end <= budget // 4) & (F.col("span") < F.col("last"))
    placed = spans.withColumn("window", F.explode(
        F.when(leads, F.sequence("span", "last")).when(recent, F.array("span", F.col("span") + 1))
        .otherwise(F.array("span"))))
    repeated = F.col("window") != F.col("span")
    # What a repeated turn needs: the system turn itself, any other all turns from it to the end of its span.
    needs = F.when(leads, F.col("tokens")).otherwise(to_end)
    filled = placed.groupBy("conv_id", "window").agg(
        F.sum(F.when(~repeated, F.col("tokens")).otherwise(0)).alias("own"),
        F.coalesce(F.max(F.when(repeated & leads, F.col("tokens"))), F.lit(0)).alias("system"),
        F.sort_array(F.collect_list(F.struct("at", "role", "text", repeated.alias("repeated"), "tokens",
                                             needs.alias("needs"), leads.alias("leads")))).alias("turns"))
    left = F.lit(budget) - F.col("own")
    beside = F.when(F.col("system") <= left, left - F.col("system")).otherwise(left)
    windows = (filled.withColumn("left", left).withColumn("beside", beside)
               .withColumn("turns", F.filter("turns", lambda t: ~t["repeated"] | (
                   t["needs"] <= F.when(t["leads"], F.col("left")).otherwise(F.col("beside")))))
               .withColumn("n_tokens", F.aggregate("turns", F.lit(0).cast("long"), lambda n, t: n + t["tokens"])))

    def segments(t: Column) -> Column:
        def part(value: Column, loss: Column) -> Column:
            return F.struct(value.alias("text"), loss.alias("loss"), t["repeated"].alias("repeated"))

        return F.array(part(F.concat(F.lit("<|"), escape(t["role"]), F.lit("|>")), F.lit(False)),
                       part(escape(t["text"]), (t["role"] == "assistant") & ~t["repeated"]),
                       part(F.lit(END), F.lit(False)))

    return windows.select("conv_id", "window", "n_tokens", F.flatten(F.transform("turns", segments)).alias("segments"))


def read_back(windows: DataFrame) -> DataFrame:
    """What the windows of :func:`format_windows` say, one row per conversation.

    Returns ``conv_id, n_turns, turns_sha256`` (of role, line break, text and
    line break of every turn), ``loss_chars, loss_sha256`` (of all text that is
    trained on) and ``formatted_chars``, the length of all windows."""
    own = F.array_join(F.transform(F.filter("segments", lambda s: ~s["repeated"]), lambda s: s["text"]), "")
    turns = F.filter(F.split(own, r"<\|end\|>"), lambda t: t != "")
    said = F.transform(turns, lambda t: F.concat(
        unescape(F.regexp_extract(t, r"(?s)^<\|(.*?)\|>", 1)), F.lit("\n"),
        unescape(F.regexp_extract(t, r"(?s)^<\|.*?\|>(.*)$", 1)), F.lit("\n")))
    trained = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    whole = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    parts = windows.select("conv_id", F.size(turns).alias("n"), F.length(whole).alias("chars"), F.struct(
        "window", F.array_join(said, "").alias("said"), F.array_join(trained, "").alias("trained")).alias("part"))
    joined = parts.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
                                          F.sort_array(F.collect_list("part")).alias("parts"))
    return (joined.withColumn("said", F.array_join("parts.said", "")).withColumn("trained", F.array_join("parts.trained", ""))
            .select("conv_id", "n_turns", F.sha2("said", 256).alias("turns_sha256"),
                    F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
                    "formatted_chars"))
