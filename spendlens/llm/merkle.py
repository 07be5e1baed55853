"""A hash tree over a dataset, which proves that single rows are unchanged.

Every row's digest is a leaf. Rows form a tree for each group, in the order of their ids:
each run of ``FAN_OUT`` digests is hashed to one, level by level, until one is left. The
groups' digests form the tree above, whose root stands for the whole dataset.

Digests aren't stored one by one. An aligned block of leaves keeps a level as one string
of hex digits. Substrings of fixed width are hashed to the level above, and the digests
that a proof needs are the substrings beside a row's own one. The digests of the blocks
are the leaves of the next round, so each round divides their number by ``BLOCK``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.operators.numbering import number_rows
from spendlens.session import cut

FAN_BITS, LEVELS = 3, 3
FAN_OUT, BLOCK = 1 << FAN_BITS, 1 << FAN_BITS * LEVELS
#: Hex digits of a digest.
WIDTH = 64
#: Groups of which the sizes are sent to all tasks, at most a few MB; those of more groups are joined by a shuffle.
SENT_GROUPS = 50_000


def digest(*columns: str | Column) -> Column:
    """SHA-256 over values that each carry their length, so that no two rows read alike; nulls are ``-``."""
    columns = [F.col(c) if isinstance(c, str) else c for c in columns]
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def fold(leaf: Column, siblings: Column) -> Column:
    """The root that follows from a leaf and the digests beside it, level by level."""
    return F.aggregate(siblings, leaf, lambda at, s: F.sha2(F.concat(s["left"], at.cast("binary"), s["right"]), 256))


def proof_digest(siblings: Column) -> Column:
    """One digest over all the digests of a proof."""
    none = F.lit("").cast("binary")
    return F.sha2(F.aggregate(siblings, none, lambda all_, s: F.concat(all_, s["left"], s["right"])), 256)


def _digests(level: Column, first: Column, count: Column | int) -> Column:
    """``count`` successive digests of a level; fewer where it ends. Levels are hex text kept as bytes."""
    return F.substring(level, (first * WIDTH + 1).cast("int"), (F.lit(count) * WIDTH).cast("int"))


def _parents(level: Column) -> Column:
    """The level above: one digest for each run."""
    last = F.floor((F.octet_length(level) - 1) / (FAN_OUT * WIDTH)).cast("int")
    runs = F.transform(F.sequence(F.lit(0), last), lambda run: F.sha2(_digests(level, run * FAN_OUT, FAN_OUT), 256))
    return F.array_join(runs, "").cast("binary")


def _beside(level: Column, at: Column) -> Column:
    """The digests that share a run with number ``at``: those to its left and to its right."""
    first = at - at % FAN_OUT
    return F.struct(_digests(level, first, at - first).alias("left"),
                    _digests(level, at + 1, first + FAN_OUT - 1 - at).alias("right"))


def _blocks(nodes: DataFrame, keep: list[str]) -> DataFrame:
    """Per ``group`` and ``block`` of ``nodes``: ``n``, its ``levels`` up to its own root, and its ``members``.

    ``nodes`` has ``group, place`` (from 0), ``n`` (nodes in the group), ``digest`` and ``keep``.
    """
    block = F.expr("place div %d" % BLOCK).alias("block")
    member = F.struct("place", "digest", *keep)
    blocks = nodes.groupBy("group", block).agg(F.max("n").alias("n"), F.array_sort(F.collect_list(member)).alias("members"))
    # A group that fits one block stops at its root; in a larger one all blocks are equally high.
    height = sum((F.col("n") > FAN_OUT ** k).cast("int") for k in range(LEVELS))
    leaves = F.array_join(F.transform("members", lambda m: m["digest"]), "").cast("binary")
    levels = F.aggregate(F.array_repeat(F.lit(0), height), F.array(leaves),
                         lambda found, _: F.concat(found, F.array(_parents(F.element_at(found, -1)))))
    return cut(blocks.withColumn("levels", levels).withColumn(
        "members", F.transform("members", lambda m: F.struct(m["place"].alias("place"), *[m[c].alias(c) for c in keep]))))


def _top(blocks: DataFrame) -> Column:
    return F.element_at(blocks["levels"], -1).cast("string")


def _climb(nodes: DataFrame, keep: list[str]) -> list[DataFrame]:
    """The blocks of every round, from the leaves up; each group has one block in the last round."""
    rounds, most = [], nodes.agg(F.max("n")).first()[0] or 0
    while not rounds or most > 1:
        rounds.append(_blocks(nodes, [] if rounds else keep))
        most = -(-most // BLOCK)
        below = rounds[-1]
        nodes = below.select("group", F.col("block").alias("place"), F.ceil(F.col("n") / BLOCK).alias("n"),
                             _top(below).alias("digest"))
    return rounds


def _descend(rounds: list[DataFrame], above: DataFrame, keep: list[str], roots: list[str]) -> DataFrame:
    """``group, place, leaf, siblings`` of every leaf with ``keep``, and with the columns ``roots`` of ``above``.

    ``above`` has the digests beside each group's root: ``group, place`` (0) and ``siblings``.
    """
    for number, blocks in reversed(list(enumerate(rounds))):
        own = keep if number == 0 else []

        def path(member: Column, i: Column) -> Column:
            i = i.cast("int")
            steps = F.transform(F.slice("levels", F.lit(1), F.size("levels") - 1), lambda level, k: _beside(
                level, F.call_function("shiftright", i, k.cast("int") * FAN_BITS)))
            return F.struct(member["place"].alias("place"), _digests(F.get("levels", F.lit(0)), i, 1).cast("string").alias("leaf"),
                            F.concat(steps, F.col("siblings")).alias("siblings"), *[member[c].alias(c) for c in own])

        found = blocks.join(above.withColumnRenamed("place", "block"), ["group", "block"])
        above = found.select("group", *roots, F.inline(F.transform("members", path)))
    return above


def proofs(docs: DataFrame, columns: list[str], group_col: str = "lang", id_col: str = "doc_id",
           keep: tuple[str, ...] = ()) -> DataFrame:
    """Per row: its id, ``leaf``, ``subroot`` (its group's), ``root``, ``siblings`` and the columns ``keep``.

    ``leaf`` is the digest of ``columns``. ``siblings`` are the digests beside the row's own
    one on each level, as ``left`` and ``right``; :func:`fold` leads from them to the root.
    Rows are ordered by id within a group and groups by name, nulls first; rows alike in
    both by their digest. Repeated rows are leaves of their own. An empty table has no rows
    and no root. Further columns are ignored, and texts of any length are hashed as a whole.
    """
    kept = ["keep%d" % k for k in range(len(keep))]
    group = F.coalesce(F.concat(F.lit(":"), F.col(group_col).cast("string")), F.lit(""))
    rows = docs.select(group.alias("group"), F.col(id_col).alias("id"), digest(*columns).alias("digest"),
                       *[F.col(c).alias(k) for c, k in zip(keep, kept)])
    numbered = number_rows(rows, ["group", "id", "digest"], "at", start=0)
    sizes = cut(numbered.groupBy("group").agg(F.min("at").alias("first"), F.count("*").alias("n")))
    # Most rows may belong to one group, so they shouldn't be dealt by group.
    sizes = F.broadcast(sizes) if sizes.count() <= SENT_GROUPS else sizes
    leaves = numbered.join(sizes, "group").withColumn("place", F.col("at") - F.col("first"))
    trees = _climb(leaves, ["id", *kept])

    subroots = trees[-1].select(F.col("group").alias("name"), _top(trees[-1]).alias("digest"))
    groups = number_rows(subroots, ["name"], "place", start=0)
    crown = _climb(groups.withColumns({"group": F.lit(""), "n": F.lit(groups.count()).cast("long")}), ["name"])
    start = crown[-1].select("group", F.lit(0).cast("long").alias("place"), _top(crown[-1]).alias("root"),
                             F.array().cast("array<struct<left:binary,right:binary>>").alias("siblings"))
    named = _descend(crown, start, ["name"], ["root"]).select(
        F.col("name").alias("group"), F.lit(0).cast("long").alias("place"), F.col("leaf").alias("subroot"), "root", "siblings")
    return _descend(trees, named, ["id", *kept], ["subroot", "root"]).select(
        F.col("id").alias(id_col), "leaf", "subroot", "root", "siblings", *[F.col(k).alias(c) for c, k in zip(keep, kept)])


def verify_copies(docs: DataFrame, columns: list[str], copy_col: str, group_col: str = "lang",
                  id_col: str = "doc_id") -> DataFrame:
    """Whether the copy of each row still belongs to the recorded dataset.

    ``copy_col`` is a struct with the row's ``columns`` as found in the copy. Returns the id,
    ``leaf, subroot, root`` as recorded, ``proof_sha256`` (a digest of the proof), ``folded_root``
    (what follows from the copy and the proof) and ``verified``.
    """
    found = docs.withColumn("__found", digest(*[F.col(copy_col)[c] for c in columns]))
    return (proofs(found, columns, group_col, id_col, ("__found",))
            .select(id_col, "leaf", "subroot", "root", proof_digest(F.col("siblings")).alias("proof_sha256"),
                    fold(F.col("__found"), F.col("siblings")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
