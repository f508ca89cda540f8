"""Format conversations as training windows of bounded size.

Prefix sums of turn sizes cut a conversation between turns into spans that fit
a token budget. A later window starts with the system turn and the last few
turns before its span; these repeat what an earlier window taught, so only the
assistant texts of the span itself carry loss.

A turn reads ``<|turn|>role<|text|>text<|end|>``. Inside roles and texts every
``<|`` gets a backslash after the ``<``, and so does every ``<\\|`` of any length,
so markers never occur in them and taking one backslash away restores them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
BUDGET = 2048
HISTORY_TURNS = 2
#: Repeated turns take at most the budget divided by this; longer ones are not repeated.
HISTORY_SHARE = 4
CHARACTERS_PER_TOKEN = 4


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def token_estimate(text: Column) -> Column:
    return F.ceil(F.length(text) / CHARACTERS_PER_TOKEN).cast("long")


def span_starts(turns: Column, budget: int, repeated: Column) -> Column:
    """1-based places of the turns that open a window.

    A turn opens one if it would pass the budget, of which every window but the
    first leaves ``repeated`` tokens to the turns that it repeats.
    """
    first = F.struct(F.array(F.lit(1)).alias("starts"), F.lit(0).cast("long").alias("before"),
                     F.lit(budget).cast("long").alias("room"))

    def add(state: Column, turn: Column) -> Column:
        full = (turn["total"] - state["before"] > state["room"]) & (turn["place"] > F.element_at(state["starts"], -1))
        opened = F.struct(F.concat(state["starts"], F.array(turn["place"])).alias("starts"),
                          (turn["total"] - turn["tokens"]).alias("before"),
                          F.greatest(F.lit(budget) - repeated, F.lit(1)).cast("long").alias("room"))
        return F.when(full, opened).otherwise(state)

    return F.aggregate(turns, first, add, lambda state: state["starts"])


def window_turns(starts: Column, size: Column, history_turns: int) -> Column:
    """The turns that each window may hold, as (window, start, place), from the places that open windows.

    These are the window's own turns, the ``history_turns`` before them and, in
    all windows but the first, the conversation's first turn.
    """
    def held(start: Column, window: Column) -> Column:
        last = F.coalesce(F.get(starts, window + 1) - 1, size)
        near = F.sequence(F.greatest(start - history_turns, F.lit(1)), last)
        return F.transform(F.array_union(F.array(F.lit(1)), near), lambda place: F.struct(
            window.alias("window"), start.alias("start"), place.alias("place")))

    return F.flatten(F.transform(starts, held))


def formatted_windows(turns: DataFrame, budget: int = BUDGET, history_turns: int = HISTORY_TURNS) -> DataFrame:
    """Windows of all conversations: conv_id, window, text, repeated_turns, loss_spans.

    ``turns`` has conv_id, turn, role, text; a null role or text is empty, and
    rows that share a turn number follow each other by role and text. A null
    conv_id is a conversation of its own. No turn is ever cut: one that is
    larger than the budget fills a window alone. ``loss_spans`` are (start,
    length) in characters of the window's text. Only turn sizes are gathered by
    conversation; texts meet by window.
    """
    order = W.partitionBy("conv_id").orderBy("turn", "role", "text")
    lines = (turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                          F.coalesce("text", F.lit("")).alias("text"))
             .withColumns({"head": F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(TEXT)),
                           "body": escaped(F.col("text"))})
             .withColumns({"line": F.concat("head", "body", F.lit(END)), "place": F.row_number().over(order)})
             .withColumn("tokens", token_estimate(F.col("line"))))
    sizes = (lines.withColumn("total", F.sum("tokens").over(order.rowsBetween(W.unboundedPreceding, 0)))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("place", "tokens", "total"))).alias("sizes"),
                                     F.coalesce(F.sum(F.when((F.col("place") == 1) & (F.col("role") == "system"), F.col("tokens"))),
                                                F.lit(0)).alias("opening")))
    longest = budget // HISTORY_SHARE // max(history_turns, 1)
    starts = span_starts(F.col("sizes"), budget, F.col("opening") + history_turns * longest)
    held = (sizes.withColumn("starts", starts)
            .select(F.col("conv_id").alias("talk"), F.inline(window_turns(F.col("starts"), F.size("sizes"), history_turns))))
    own = F.col("place") >= F.col("start")
    repeated = ((F.col("place") == 1) & (F.col("role") == "system")) | (
        (F.col("place") >= F.col("start") - history_turns) & (F.col("tokens") <= longest))
    turn = F.struct("place", "line", F.length("line").alias("width"), (own & (F.col("role") == "assistant")).alias("taught"),
                    (~own).alias("repeated"), F.length("head").alias("text_from"), F.length("body").alias("length"))
    windows = (lines.join(held.withColumnRenamed("place", "at"), F.col("conv_id").eqNullSafe(F.col("talk")) & (F.col("place") == F.col("at")))
               .filter(own | repeated).groupBy("conv_id", "window").agg(F.sort_array(F.collect_list(turn)).alias("turns")))

    def add(state: Column, turn: Column) -> Column:
        span = F.struct((state["at"] + turn["text_from"]).alias("start"), turn["length"].alias("length"))
        return F.struct((state["at"] + turn["width"]).alias("at"),
                        F.when(turn["taught"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    return windows.select("conv_id", "window", F.array_join("turns.line", "").alias("text"),
                          F.size(F.filter("turns", lambda t: t["repeated"])).alias("repeated_turns"),
                          F.aggregate("turns", first, add, lambda state: state["spans"]).alias("loss_spans"))


def read_back(windows: DataFrame) -> DataFrame:
    """Turns and taught texts of each conversation, recovered from its windows.

    Columns: conv_id, turns (role and text), taught (texts), formatted_chars.
    """
    def parsed(line: Column) -> Column:
        return F.struct(unescaped(F.substring_index(line, TEXT, 1)).alias("role"),
                        unescaped(F.substring_index(F.substring_index(line, TEXT, -1), END, 1)).alias("text"))

    lines = F.split("text", r"<\|turn\|>")
    fresh = F.slice(lines, F.col("repeated_turns") + 2, F.size(lines))
    taught = F.transform("loss_spans", lambda s: unescaped(F.substring(F.col("text"), s["start"] + 1, s["length"])))
    parts = windows.select("conv_id", F.struct("window", F.transform(fresh, parsed).alias("turns"),
                                               taught.alias("taught"), F.length("text").alias("chars")).alias("part"))
    return (parts.groupBy("conv_id").agg(F.sort_array(F.collect_list("part")).alias("parts"))
            .select("conv_id", F.flatten("parts.turns").alias("turns"), F.flatten("parts.taught").alias("taught"),
                    F.aggregate("parts.chars", F.lit(0).cast("long"), lambda a, b: a + b).alias("formatted_chars")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and digest what can be read back from the windows."""
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    taught = F.array_join("taught", "")
    return read_back(formatted_windows(turns)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
        F.length(taught).cast("long").alias("loss_chars"), F.sha2(taught, 256).alias("loss_sha256"), "formatted_chars")
