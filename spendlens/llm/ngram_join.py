"""Exact similarity join of texts by the Jaccard index of their word n-grams.

1. Every text becomes the set of its n-gram hashes. Texts with equal sets are one class.
2. Similar sets share several of their smallest hashes. Only these are counted, and a
   class with too few that occur elsewhere can't have a partner (nearly all of them).
3. The others are put into families, so that similar classes always share one: classes with
   much in common form one, and each of their rarest hashes found outside it leads to another.
4. Each family is joined through a signature tree. Its nodes hold the combined bitmaps
   of their sets and the range of set sizes. Two nodes are compared from the root down
   and dropped as soon as the greatest possible overlap is too small. Large families
   are cut into blocks of bounded size, and pairs of blocks are joined by separate tasks.

No step emits the pairs within a group: classes that are already connected aren't
compared again, and links leave a task as one row per class.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.components import components
from spendlens.session import cut
from spendlens.llm.textops import mix, ngrams, slices, token_hashes

WORDS = 5
PERCENT = 80
#: One in so many of a set's hashes must be shared, on top of the guaranteed one.
SPARE = 10
#: Hashes in a block of a family, about 16 MB.
BLOCK_HASHES = 2_000_000
LEAF = 64
#: Length of a signature by the mean set size, its limit, and how many words are compared at once.
BITS_PER_HASH = 24
MAX_SIGNATURE_BITS = 18
SIGNATURE_WORDS = 1 << 19


def shingle_sets(texts: pa.Array, words: int = WORDS):
    """Per slice: ``(first row, hashes, heads)``; text i has the sorted set ``hashes[heads[i]:heads[i + 1]]``."""
    for first, data, bounds in slices(texts, lower=True):
        tokens, owner = token_hashes(data, bounds, "words")
        n = len(bounds) - 1
        grams, at = ngrams(tokens, owner, words)
        count = np.bincount(owner, minlength=n)
        short = np.flatnonzero((count > 0) & (count < words))
        starts = np.searchsorted(owner, short)
        whole = [ngrams(tokens[a:a + k], owner[a:a + k], int(k))[0] for a, k in zip(starts, count[short])]
        grams, owner = np.concatenate([grams, *whole]), np.concatenate([owner[at], short])
        order = np.argsort(owner, kind="stable")
        grams, owner = grams[order], owner[order]
        heads = np.searchsorted(owner, np.arange(n + 1))
        for a, b in zip(heads[:-1], heads[1:]):
            grams[a:b].sort()
        new = np.ones(len(grams), bool)
        new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
        yield first, grams[new], np.searchsorted(owner[new], np.arange(n + 1))


def digests(hashes: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """One number for each set; equal sets have equal ones."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes + np.uint64(1)))])
    return mix(sums[heads[1:]] - sums[heads[:-1]]).view(np.int64)


def _needed(n, percent: int):
    """Least overlap of a set of ``n`` hashes with a similar one."""
    return -(-n * percent // 100)


def profiles(docs: DataFrame, id_col: str, text_col: str, words: int, percent: int) -> DataFrame:
    """Per text: ``id, n`` (set size), ``digest`` and ``keys``, its smallest hashes."""
    def run(batches):
        for batch in batches:
            for first, hashes, heads in shingle_sets(batch[1], words):
                n = np.diff(heads)
                most = np.minimum(n, n - _needed(n, percent) + np.maximum(1, n // SPARE))
                place = np.arange(len(hashes)) - np.repeat(heads[:-1], n)
                keys = hashes[place < np.repeat(most, n)].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch[0].slice(first, len(n)), pa.array(n), pa.array(digests(hashes, heads)),
                     pa.ListArray.from_arrays(np.r_[0, np.cumsum(most)].astype(np.int32), keys)],
                    ["id", "n", "digest", "keys"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, "id %s, n long, digest long, keys array<long>" % kind)


def _shared_keys(sets: DataFrame, percent: int) -> DataFrame:
    """``digest, n, least, shared`` of the classes with enough keys that occur elsewhere.

    ``shared`` holds those keys, each with its frequency and the least digest that has it.
    Similar classes have ``least`` of them or more in common, counted by either one.
    """
    keys = sets.where("n > 0").select("digest", "n", F.explode("keys").alias("key"))
    known = (keys.groupBy("key").agg(F.count("*").alias("df"), F.min("digest").alias("low"), F.max("digest").alias("high"))
             .where("low < high").drop("high"))
    own = keys.join(known, "key").groupBy("digest").agg(
        F.max("n").alias("n"), F.collect_set(F.struct("df", "key", "low")).alias("shared"))
    least = F.greatest(F.lit(1), F.expr("((n * %d + 99) div 100) div %d" % (percent, SPARE)))
    return own.withColumn("least", least).where(F.size("shared") >= F.col("least"))


def families(sets: DataFrame, percent: int) -> DataFrame:
    """``digest, family`` of the classes that may have a partner; similar classes share at least one family.

    Classes that have half of their keys in common with one other class form a family with it, so
    a group of near copies is compared in one place. A class is in further families only for the keys
    that lead out of its own, and only if these are enough for a partner there. A sentence that many
    texts share therefore doesn't merge their families.
    """
    own = cut(_shared_keys(sets, percent))
    keys = own.select("digest", "n", F.explode("shared").alias("k")).select("digest", "n", "k.*")
    close = (keys.groupBy("digest", "low").agg(F.count("*").alias("common"), F.max("n").alias("n"))
             .where("digest <> low").where(F.col("common") * 200 >= F.col("n") * (100 - percent)))
    near = components(close.select(F.col("digest").alias("a"), F.col("low").alias("b"))).select(
        F.col("node").alias("digest"), F.col("component").alias("family"))
    placed = own.join(near, "digest", "left").withColumn("family", F.coalesce("family", "digest"))
    out = placed.select("digest", "family", "least", F.explode("shared").alias("k")).select(
        "digest", "family", "least", "k.df", "k.key")
    # Keys that lead to the same two families mostly lead to the same classes, which are then joined once.
    bridges = (out.groupBy("key").agg(F.min("family").alias("low"), F.max("family").alias("high"))
               .where("low < high").select("key", F.xxhash64("low", "high").alias("bridge")))
    rarest = (out.join(bridges, "key").groupBy("digest").agg(
        F.max("least").alias("least"), F.array_sort(F.collect_list(F.struct("df", "key", "bridge"))).alias("ways"))
        .where(F.size("ways") >= F.col("least"))
        .select("digest", F.slice("ways", F.lit(1), (F.size("ways") - F.col("least") + 1).cast("int")).alias("ways")))
    return near.unionByName(rarest.select("digest", F.explode(F.array_distinct("ways.bridge")).alias("family")))


class Links:
    """Sets of connected rows."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def join(self, a: int, b: int) -> None:
        x, y = self.root[a], self.root[b]
        self.root[self.root == max(x, y)] = min(x, y)

    def one(self, a: slice, b: slice) -> bool:
        first = self.root[a.start]
        return bool((self.root[a] == first).all() and (self.root[b] == first).all())


class SignatureTree:
    """Binary tree over sets, each node with its combined bitmap and range of sizes."""

    def __init__(self, sets: list[np.ndarray], bits: int):
        self.sets, self.n = sets, np.array([len(s) for s in sets])
        self.signatures = np.zeros((len(sets), 1 << (bits - 6)), np.uint64)
        marks = np.zeros(1 << bits, bool)
        for row, s in zip(self.signatures, sets):
            at = (s >> np.uint64(64 - bits)).astype(np.int64)
            marks[at] = True
            row[:] = np.packbits(marks).view(np.uint64)
            marks[at] = False
        # Several hashes of a set may share a bit; so many at most are missing from a count of bits.
        self.hidden = self.n - np.bitwise_count(self.signatures).sum(1, dtype=np.int64)
        self.levels = [[(slice(a, min(a + LEAF, len(sets))), np.bitwise_or.reduce(self.signatures[a:a + LEAF]),
                         self.n[a:a + LEAF].min(), self.n[a:a + LEAF].max(), self.hidden[a:a + LEAF].max())
                        for a in range(0, len(sets), LEAF)]]
        while len(self.levels[-1]) > 1:
            low = self.levels[-1]
            self.levels.append([self._merge(low[i:i + 2]) for i in range(0, len(low), 2)])

    @staticmethod
    def _merge(nodes):
        rows, bits, least, most, hidden = zip(*nodes)
        return slice(rows[0].start, rows[-1].stop), np.bitwise_or.reduce(bits), min(least), max(most), max(hidden)


def _similar(overlap, sizes, percent: int):
    """Whether sets with this overlap and sum of sizes are similar: 100 * shared >= percent * all."""
    return overlap * (100 + percent) >= percent * sizes


def _overlap(a: np.ndarray, b: np.ndarray) -> int:
    return int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())


def _join_leaves(left: SignatureTree, right: SignatureTree, a: slice, b: slice, links: Links, offset: int,
                 percent: int) -> None:
    """Connect the similar sets of two leaves; sets that are connected already aren't compared."""
    x, y = np.arange(a.start, a.stop), np.arange(b.start, b.stop)
    root_x, root_y = links.root[x], links.root[y + offset]
    names, count = np.unique(np.concatenate([root_x, root_y]), return_counts=True)
    main = names[count.argmax()]
    for rows, others in ((x[root_x != main], y), (x[root_x == main], y[root_y != main])):
        step = max(1, SIGNATURE_WORDS // max(1, len(others) * right.signatures.shape[1]))
        for at in range(0, len(rows) if len(others) else 0, step):
            part = rows[at:at + step]
            most = np.bitwise_count(left.signatures[part][:, None] & right.signatures[others]).sum(2, dtype=np.int64)
            most += np.minimum(left.hidden[part][:, None], right.hidden[others])
            maybe = _similar(most, left.n[part][:, None] + right.n[others], percent)
            maybe &= links.root[part][:, None] != links.root[others + offset]
            p, q = np.nonzero(maybe)
            for i, j in zip(part[p], others[q]):
                if links.root[i] != links.root[j + offset] and _similar(
                        _overlap(left.sets[i], right.sets[j]), left.n[i] + right.n[j], percent):
                    links.join(i, j + offset)


def join_trees(left: SignatureTree, right: SignatureTree, links: Links, offset: int, percent: int) -> None:
    """Connect the similar sets of two trees (or of one with itself, at ``offset`` 0)."""
    todo = [(len(left.levels) - 1, 0, len(right.levels) - 1, 0)]
    while todo:
        i, a, j, b = todo.pop()
        if left is right and a * 2 ** i > (b + 1) * 2 ** j - 1:
            continue
        rows_a, bits_a, least_a, most_a, hidden_a = left.levels[i][a]
        rows_b, bits_b, least_b, most_b, hidden_b = right.levels[j][b]
        most = min(int(np.bitwise_count(bits_a & bits_b).sum()) + min(hidden_a, hidden_b), most_a, most_b)
        if not _similar(most, least_a + least_b, percent) or most * 100 < percent * max(least_a, least_b):
            continue
        if links.one(rows_a, slice(rows_b.start + offset, rows_b.stop + offset)):
            continue
        if not (i or j):
            _join_leaves(left, right, rows_a, rows_b, links, offset, percent)
        elif i >= j:
            todo += [(i - 1, x, j, b) for x in (2 * a, 2 * a + 1) if x < len(left.levels[i - 1])]
        else:
            todo += [(i, a, j - 1, x) for x in (2 * b, 2 * b + 1) if x < len(right.levels[j - 1])]


def connect(blocks: list[tuple[np.ndarray, list[np.ndarray]]], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Digests of one block's sets, or of two whose sets are joined, and the least digest each is connected to."""
    mean = sum(len(s) for _, sets in blocks for s in sets) / sum(len(sets) for _, sets in blocks)
    bits = min(MAX_SIGNATURE_BITS, max(6, int(np.ceil(np.log2(BITS_PER_HASH * mean)))))
    trees, names = [], []
    for digest, sets in blocks:
        # Sets with the same smallest hash are often alike, so nodes of neighbours stay selective.
        order = np.lexsort(([len(s) for s in sets], [s[0] for s in sets]))
        trees.append(SignatureTree([sets[i] for i in order], bits))
        names.append(digest[order])
    digest = np.concatenate(names)
    links = Links(len(digest))
    join_trees(trees[0], trees[-1], links, len(names[0]) if len(trees) > 1 else 0, percent)
    least = np.full(len(digest), np.iinfo(np.int64).max)
    np.minimum.at(least, links.root, digest)
    return digest, least[links.root]


def family_links(docs: DataFrame, members: DataFrame, id_col: str, text_col: str, words: int, percent: int) -> DataFrame:
    """``digest, linked``: joins each family's texts, block by block.

    ``members`` has one document per class and family: ``id, digest, n, family``.
    """
    size = members.groupBy("family").agg(F.ceil(F.sum("n") / BLOCK_HASHES).cast("int").alias("blocks"))
    placed = members.join(size, "family").withColumn("block", F.pmod(F.hash("digest"), F.col("blocks")))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(placed, "id")
    tasks = (texts.select("digest", "text", "family", "block", other.alias("other"))
             .select("digest", "text", "family", "block", F.least("block", "other").alias("i"),
                     F.greatest("block", "other").alias("j")))

    def run(batches):
        task, blocks = None, {}

        def done():
            # A pair of blocks leaves links within each block to that block's own task.
            parts = [(np.array(d), s) for d, s in blocks.values()]
            if task[1] != task[2] and len(parts) < 2:
                return
            digest, least = connect(parts, percent)
            moved = digest != least
            yield pa.RecordBatch.from_arrays([pa.array(digest[moved]), pa.array(least[moved])], ["digest", "linked"])

        for batch in batches:
            keys = list(zip(*(batch[c].to_pylist() for c in ("family", "i", "j", "block", "digest"))))
            for first, hashes, heads in shingle_sets(batch["text"], words):
                for k, found in enumerate(digests(hashes, heads)):
                    *now, block, digest = keys[first + k]
                    if found != digest:
                        continue  # another text under the same id
                    if now != task:
                        if task:
                            yield from done()
                        task, blocks = now, {}
                    names, sets = blocks.setdefault(block, ([], []))
                    names.append(digest)
                    sets.append(hashes[heads[k]:heads[k + 1]].copy())
        if task:
            yield from done()

    return (tasks.repartition("family", "i", "j").sortWithinPartitions("family", "i", "j")
            .mapInArrow(run, "digest long, linked long"))


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS,
                  percent: int = PERCENT) -> DataFrame:
    """Per document: ``id, n_shingles, component_id``.

    Two documents link when 100 * shared n-grams >= ``percent`` * all n-grams of both.
    ``component_id`` is the smallest id reachable by links. A text with fewer than
    ``words`` words has one n-gram, all of it. Null texts and texts without a word have
    none and link with nothing. Rows that repeat an id keep a row each. Rows without an
    id link only through an equal text that has one. Further columns are ignored.
    """
    # The keys take about as much room as the texts, so they are made anew where they are shuffled, not stored.
    keyed = profiles(docs, id_col, text_col, words, percent)
    sets = cut(keyed.drop("keys"))
    family = families(keyed, percent)
    classes = sets.where("n > 0").groupBy("digest").agg(F.min("id").alias("id"), F.max("n").alias("n"))
    links = family_links(docs, classes.join(family, "digest"), id_col, text_col, words, percent)
    linked = components(links.select(F.col("digest").alias("a"), F.col("linked").alias("b"))).select(
        F.col("node").alias("digest"), F.col("component").alias("linked"))
    named = (classes.select("digest", "id").join(linked, "digest", "left")
             .withColumn("linked", F.coalesce("linked", "digest")))
    names = named.groupBy("linked").agg(F.min("id").alias("component_id"))
    found = named.join(names, "linked").select("digest", "component_id")
    return (sets.select("id", "n", "digest").join(found, "digest", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")))
