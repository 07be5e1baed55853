"""Formatting of conversations into training windows of a bounded token count.

Prefix sums of turn tokens cut a conversation into turn-aligned spans. Each span
becomes a window: the system turn, a limited piece of the turns before it, and
its own turns. Only assistant texts that appear for the first time are trained
on, so repeated turns are left out of the loss mask and each assistant text is
under it exactly once.

The sums are taken per block of turns first, so a conversation that holds a large
part of all rows is still worked on by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET = 4096
HISTORY = 1024
BLOCK = 4096
START, END = "<|im_start|>", "<|im_end|>\n"


def count_tokens(text: Column) -> Column:
    """Words and punctuation marks, a model-independent stand-in for tokens."""
    return F.regexp_count(text, F.lit(r"\w+|[^\w\s]"))


def escape(text: Column) -> Column:
    r"""One more backslash inside each ``<|``, ``<\|``, ``<\\|`` ...; no ``<|`` is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _escape_role(role: Column) -> Column:
    return F.replace(F.replace(escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def _head(role: Column) -> Column:
    return F.concat(F.lit(START), _escape_role(role), F.lit("\n"))


def placed_turns(turns: DataFrame, tokens=count_tokens) -> DataFrame:
    """Turns with ``pos`` in their conversation and ``start``, the tokens before them.

    Tokens are those of the whole message, marks and escapes included.
    """
    t = turns.select(F.struct("conv_id").alias("c"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                     F.coalesce("text", F.lit("")).alias("text"))
    t = (t.withColumn("tokens", tokens(F.concat(_head(F.col("role")), escape(F.col("text")), F.lit(END))).cast("long"))
         .withColumn("block", F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-(2 ** 62)))))
    by_block = Window.partitionBy("c").orderBy("block")
    sums = t.groupBy("c", "block").agg(F.sum("tokens").alias("t"), F.count("*").alias("n")).select(
        "c", "block", (F.sum("t").over(by_block) - F.col("t")).alias("tokens_before"),
        (F.sum("n").over(by_block) - F.col("n")).alias("rows_before"))
    inside = Window.partitionBy("c", "block").orderBy("turn", "role", "text")
    earlier = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (t.withColumn("place", F.row_number().over(inside) - 1)
            .withColumn("inside", F.sum("tokens").over(earlier) - F.col("tokens"))
            .join(sums, ["c", "block"])
            .select("c", "role", "text", "tokens", (F.col("rows_before") + F.col("place")).alias("pos"),
                    (F.col("tokens_before") + F.col("inside")).alias("start")))


def windowed_turns(placed: DataFrame, budget: int, history: int) -> DataFrame:
    """One row per window and turn in it; ``context`` marks repeated turns.

    A turn that crosses a multiple of the span length stands alone, so no other
    span exceeds its length. ``window`` is that multiple and whether it stands alone.
    """
    is_system = (F.col("pos") == 0) & (F.col("role") == "system")
    system = placed.where(is_system).select("c", F.col("text").alias("system"), F.col("tokens").alias("system_tokens"))
    t = placed.join(system, "c", "left").withColumn("system_tokens", F.coalesce("system_tokens", F.lit(0)))
    t = (t.withColumn("span", F.greatest(budget - history - F.col("system_tokens"), F.lit(max(1, budget // 4))))
         .withColumn("start", F.when(is_system, 0).otherwise(F.col("start") - F.col("system_tokens")))
         .withColumn("tokens", F.when(is_system, 0).otherwise(F.col("tokens")))
         .withColumn("k", F.expr("start div span")))
    alone = (F.col("start") > F.col("k") * F.col("span")) & (
        F.col("start") + F.col("tokens") > (F.col("k") + 1) * F.col("span"))
    t = t.withColumn("window", F.struct("k", alone.alias("alone")))
    own = t.select("c", "window", "pos", "role", "text", F.lit(False).alias("context"))
    windows = t.groupBy("c", "window").agg(F.min("pos").alias("first_pos"), F.min("start").alias("first_start"),
                                           F.first("system").alias("system"))
    later = windows.where("first_pos > 0").withColumn("k", F.col("window.k"))
    near = (t.where(~is_system)
            .withColumn("k", F.explode(F.sequence("k", F.expr("(start + %d) div span" % history))))
            .select("c", "k", "pos", "role", "text", "start"))
    repeated = (near.join(later.drop("system"), ["c", "k"])
                .where((F.col("pos") < F.col("first_pos")) & (F.col("start") >= F.col("first_start") - history))
                .select("c", "window", "pos", "role", "text", F.lit(True).alias("context")))
    systems = later.where("system is not null").select(
        "c", "window", F.lit(0).cast("long").alias("pos"), F.lit("system").alias("role"),
        F.col("system").alias("text"), F.lit(True).alias("context"))
    return own.unionByName(repeated).unionByName(systems)


def format_conversations(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY,
                         tokens=count_tokens) -> DataFrame:
    """Training windows of ``turns`` (``conv_id, turn, role, text``).

    Returns ``conv_id, first_turn`` (place of the window's first new turn),
    ``text``, ``n_context`` (repeated turns at its start) and ``loss_spans``
    (``start`` and ``length`` in code points of ``text``). A window holds at most
    ``budget`` tokens, those of the marks included, unless one turn or the system turn is
    longer by itself. Texts of any length stay whole.

    Turns are never cut or dropped. Null texts and roles are empty; turns without
    a number come first; turns with the same number are ordered by role and text
    and repeated ones are kept; rows without a ``conv_id`` form one conversation.
    """
    if not 0 <= history < budget:
        raise ValueError("history must be at least 0 and less than budget")
    rows = windowed_turns(placed_turns(turns, tokens), budget, history)
    head = _head(F.col("role"))
    body = escape(F.col("text"))
    message = F.struct("pos", "context", ((F.col("role") == "assistant") & ~F.col("context")).alias("loss"),
                       F.length(head).alias("head"), F.length(body).alias("body"),
                       F.concat(head, body, F.lit(END)).alias("text"))
    whole = rows.groupBy("c", "window").agg(F.sort_array(F.collect_list(message)).alias("m"))
    lengths = F.transform("m", lambda x: x["head"] + x["body"] + len(END))
    before = lambda i: F.aggregate(F.slice("lengths", F.lit(1), i), F.lit(0), lambda a, n: a + n)
    spans = F.transform("m", lambda x, i: F.when(x["loss"], F.struct(
        (before(i) + x["head"]).alias("start"), x["body"].alias("length"))))
    own = F.filter("m", lambda x: ~x["context"])
    return whole.withColumn("lengths", lengths).select(
        "c.conv_id", own[0]["pos"].alias("first_turn"),
        F.array_join(F.transform("m", lambda x: x["text"]), "").alias("text"),
        (F.size("m") - F.size(own)).alias("n_context"),
        F.filter(spans, lambda s: s.isNotNull()).alias("loss_spans"))


def read_messages(text: Column) -> Column:
    """The messages in a formatted window: an array of ``role`` and ``text``."""
    parts = F.split(text, r"<\|im_end\|>\n", -1)
    parts = F.slice(parts, F.lit(1), F.size(parts) - 1)
    return F.transform(parts, lambda p: F.struct(
        _unescape_role(F.substring(p, F.lit(len(START) + 1), F.instr(p, "\n") - len(START) - 1)).alias("role"),
        unescape(F.substring(p, F.instr(p, "\n") + 1, F.length(p))).alias("text")))


def conversation_digests(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Formats ``turns`` and reads the windows back into one digest row per conversation.

    ``turns_sha256`` covers role and text of every turn in order, ``loss_sha256``
    and ``loss_chars`` all text under the loss mask, and ``formatted_chars`` the
    length of all windows.
    """
    w = format_conversations(turns, budget, history)
    fresh = F.slice("messages", F.col("n_context") + 1, F.size("messages"))
    masked = F.transform("loss_spans", lambda s: unescape(F.substring(F.col("text"), s["start"] + 1, s["length"])))
    read = w.withColumn("messages", read_messages(F.col("text"))).select(
        "conv_id", "first_turn", F.length("text").alias("chars"), F.size(fresh).alias("n"),
        F.array_join(F.transform(fresh, lambda m: F.concat(m["role"], F.lit("\n"), m["text"], F.lit("\n"))), "")
        .alias("turns"), F.array_join(masked, "").alias("loss"))
    one = read.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
        F.sort_array(F.collect_list(F.struct("first_turn", "turns", "loss"))).alias("w"))
    loss = F.array_join("w.loss", "")
    return one.select("conv_id", "n_turns", F.sha2(F.array_join("w.turns", ""), 256).alias("turns_sha256"),
                      F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
                      "formatted_chars")
