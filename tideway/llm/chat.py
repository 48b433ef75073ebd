"""Format conversations as training windows with a mask for what is learned.

A window holds the conversation's system turn, some repeated history, and then
new turns up to a budget of tokens. Every turn is new in exactly one window, and
only the new turns of the assistant are learned. Windows are ranges of turns:
sums of the turns' tokens decide where each one ends. A text counts as many
tokens as it has bytes, the most that any byte-level tokenizer makes of it,
unless its own count is given.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Turn numbers that are dealt with together. Only repeated history reaches across.
BLOCK = 256


def escaped(text: Column) -> Column:
    """The text without any control string: every ``<|`` gets a backslash in between, and ``<\\|`` one more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _turns(rows: DataFrame, tokens: Column | None, history: int) -> DataFrame:
    """The turns of each block in order, with sums of their tokens, and what may be repeated before them.

    ``head`` is the conversation's system turn. ``before`` holds the last turns of
    the block before; their sums run up to 0, where this block's begin.
    """
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text) if tokens is None else F.coalesce(tokens, F.octet_length(text))
    order = F.struct(
        F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), text.alias("text"), size.cast("long").alias("size")
    )
    rows = rows.select("conv_id", F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-1)).alias("block"), order.alias("t"))
    first = Window.partitionBy("conv_id", "block").orderBy("t")
    role, said = F.url_encode("t.role"), escaped(F.col("t.text"))
    # The two marks and the two line feeds are a token each; a backslash may split one token into three.
    frame = F.octet_length(role) + 4 + 3 * (F.octet_length(said) - F.octet_length("t.text"))
    turn = F.struct(
        F.row_number().over(first).alias("at"),
        F.col("t.role").alias("role"),
        F.concat(F.lit(START), role, F.lit("\n"), said, F.lit(END + "\n")).alias("shown"),
        (F.col("t.size") + frame).alias("tokens"),
    )
    turns = rows.withColumn("turn", turn).withColumn(
        "turn", F.col("turn").withField("sum", F.sum("turn.tokens").over(first.rowsBetween(Window.unboundedPreceding, 0)))
    )
    blocks = turns.groupBy("conv_id", "block").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    head = F.min(F.struct("block", "turn"))
    system = turns.groupBy("conv_id").agg(head.alias("head")).where("head.turn.role = 'system'")
    blocks = blocks.join(system, "conv_id", "left").withColumn("with_head", F.expr("coalesce(block = head.block, false)"))
    last = F.expr(
        f"""transform(
            filter(turns, t -> element_at(turns, -1).sum - t.sum + t.tokens <= {history} AND NOT (with_head AND t.at = 1)),
            t -> named_struct('at', 0, 'role', t.role, 'shown', t.shown, 'tokens', t.tokens,
                              'sum', t.sum - element_at(turns, -1).sum)
        )"""
    )
    before = blocks.select("conv_id", (F.col("block") + 1).alias("block"), last.alias("before"))
    return blocks.join(before, ["conv_id", "block"], "left")


def _spans(room: str) -> str:
    """SQL for the places where windows begin: a turn begins one if the sum since the last beginning exceeds ``room``."""
    return f"""aggregate(
        turns,
        struct(array(1) AS starts, 0L AS base),
        (found, t) -> if(
            t.sum - found.base > {room} AND t.sum - t.tokens > found.base,
            struct(found.starts || array(t.at) AS starts, t.sum - t.tokens AS base),
            found
        ),
        found -> found.starts
    )"""


def chat_windows(rows: DataFrame, budget: int = 8192, history: int = 1024, tokens: Column | None = None) -> DataFrame:
    """Windows of at most ``budget`` tokens, or of the system turn and one turn too long for that.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``, a row for each
    turn. Turns without a number come first; NULL roles and texts are empty;
    repeated rows are turns of their own. ``tokens`` counts a text's tokens;
    where it is NULL or not given, bytes count. Returns ``conv_id, block, window,
    text, repeated, loss``: how many turns at the text's beginning are repeated,
    and the ranges of characters to learn (from 1, the end not included). Up to
    ``history`` tokens before a window are repeated, as far as they fit, and the
    system turn, if it is the first turn.
    """
    turns = _turns(rows, tokens, history).withColumn("kept", F.expr("coalesce(head.turn.tokens, 0L)"))
    starts = turns.withColumn("starts", F.expr(_spans(f"greatest({budget} - {history} - kept, 1)")))
    windows = starts.select("*", F.posexplode("starts").alias("window", "start"))
    windows = windows.withColumn("stop", F.expr("coalesce(get(starts, window + 1), size(turns) + 1)"))
    windows = windows.withColumn("base", F.expr("turns[start - 1].sum - turns[start - 1].tokens"))
    windows = windows.withColumn("room", F.expr(f"least({history}, {budget} - kept - turns[stop - 2].sum + base)"))
    own = windows.select(
        "conv_id",
        "block",
        "window",
        F.expr("slice(turns, start, stop - start)").alias("fresh"),
        F.expr(
            """filter(
                concat(coalesce(before, array()), slice(turns, 1, start - 1)),
                t -> base - t.sum + t.tokens <= room AND NOT (with_head AND t.at = 1)
            )"""
        ).alias("past"),
        F.expr("if(head IS NULL OR (with_head AND start = 1), array(), array(head.turn))").alias("system"),
    )
    own = own.withColumn("old", F.concat("system", "past")).withColumn("turns", F.concat("old", "fresh"))
    # Each turn's place in the text, and whether it is learned.
    placed = F.expr(
        f"""aggregate(
            transform(turns, (t, i) -> struct(
                length(t.shown) AS size,
                instr(t.shown, '\\n') AS head,
                t.role = 'assistant' AND i >= size(old) AS learned
            )),
            struct(cast(array() AS array<struct<start:int,stop:int>>) AS loss, 1 AS at),
            (found, t) -> struct(
                if(t.learned,
                   found.loss || array(struct(found.at + t.head AS start, found.at + t.size - {len(END) + 1} AS stop)),
                   found.loss) AS loss,
                found.at + t.size AS at
            ),
            found -> found.loss
        )"""
    )
    return own.select(
        "conv_id",
        "block",
        "window",
        F.expr("array_join(transform(turns, t -> t.shown), '')").alias("text"),
        F.size("old").alias("repeated"),
        placed.alias("loss"),
    )


def read_back(windows: DataFrame) -> DataFrame:
    """The new turns of each window, and what it teaches, taken from its text alone.

    Adds ``turns``, an array of ``role`` and ``text``, and ``learned``, an array
    of texts, both with the original control strings.
    """
    parts = F.expr(f"slice(split(text, '{START.replace('|', '[|]')}', -1), repeated + 2, 1000000)")
    turn = F.transform(
        parts,
        lambda p: F.struct(
            F.url_decode(F.substring_index(p, "\n", 1)).alias("role"),
            unescaped(
                p.substr(F.instr(p, "\n") + 1, F.length(p) - F.instr(p, "\n") - len(END) - 1)
            ).alias("text"),
        ),
    )
    learned = F.transform("loss", lambda s: unescaped(F.col("text").substr(s["start"], s["stop"] - s["start"])))
    return windows.withColumns({"turns": turn, "learned": learned})


def window_digests(windows: DataFrame) -> DataFrame:
    """A row for each conversation that proves its windows complete.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars``. The first digest covers each turn's role, a line feed, its
    text and a line feed; the second all learned text.
    """
    said = F.expr(r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '')")
    each = read_back(windows).select(
        "conv_id",
        F.struct("block", "window", said.alias("said"), F.array_join("learned", "").alias("learned")).alias("w"),
        F.size("turns").cast("long").alias("n"),
        F.length("text").cast("long").alias("chars"),
    )
    conversations = each.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.array_sort(F.collect_list("w")).alias("w"), F.sum("chars").alias("formatted_chars")
    )
    learned = F.array_join(F.col("w.learned"), "")
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join(F.col("w.said"), ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        "formatted_chars",
    )
