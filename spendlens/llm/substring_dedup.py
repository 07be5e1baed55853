"""Removal of passages that an earlier document already holds, wherever they stand in a text.

A passage is a window of ``WINDOW`` successive words. Most windows occur once, and those
shouldn't be shuffled. So each partition first counts windows in a count-min sketch, and
the sketches are merged. Equal windows raise the same counters, so a merged count is never
below the true one. A second pass groups only windows whose count reaches two, by their
hashes of 96 bits; what the sketch passed by mistake is dropped there.

Neighbouring windows are counted together: each is counted by its least word group of half
its length. Equal windows agree in it, and it changes only every few words.

The sketch has a size limit, and every task of the second pass holds it. In a corpus far
beyond ``MAX_BITS`` counters it passes ever more windows that occur once. That costs
shuffling, and leaves the result as it is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm.textops import byte_classes, mix, ngrams, slices, token_hashes

WINDOW = 50
#: The sketch has two rows of 2^bits counters. They stop at two, and their merged form takes a bit each: 64 MB at most.
MIN_BITS, MAX_BITS = 20, 28
#: Bytes of text for each counter of a row: about one counted window in two counters.
BYTES_PER_COUNTER = 32
#: Bytes of a piece of the sketch that one task merges.
PIECE = 1 << 16
ROWS = 2
#: Windows that one task compares at once, about 100 MB.
LOT = 2_000_000


def sketch_bits(text_bytes: int) -> int:
    return min(MAX_BITS, max(MIN_BITS, (text_bytes // BYTES_PER_COUNTER).bit_length()))


def windows(data: np.ndarray, bounds: np.ndarray, size: int):
    """``(hashes, place of the first word, number of the text, least group)`` of every window."""
    tokens, owner = token_hashes(data, bounds, "words")
    found, at = ngrams(tokens, owner, size)
    part = max(1, size // 2)
    groups = np.full(len(tokens), np.iinfo(np.uint64).max)
    hashes, places = ngrams(tokens, owner, part)
    groups[places] = hashes
    # The least of size - part + 1 successive groups, by doubling the stretch covered.
    left, width = size - part + 1, 1
    while width < left:
        step = min(width, left - width)
        groups = np.minimum(groups[:-step], groups[step:]) if len(groups) > step else groups[:0]
        width += step
    heads = np.searchsorted(owner, np.arange(len(bounds) - 1))
    return found, at - heads[owner[at]], owner[at], groups[at] if len(at) else groups[:0]


def counters(groups: np.ndarray, bits: int) -> list[np.ndarray]:
    """The counter of each group in every row of the sketch."""
    return [(mix(groups + np.uint64(row + 1)) >> np.uint64(64 - bits)).astype(np.int64) for row in range(ROWS)]


def _raise(once: np.ndarray, twice: np.ndarray, at: np.ndarray) -> None:
    """Add one to the counters ``at``. ``once`` and ``twice`` have a bit for each counter that is above 0 and above 1."""
    at, count = np.unique(at, return_counts=True)
    byte, bit = at >> 3, np.left_shift(1, at & 7).astype(np.uint8)
    more = (count > 1) | (once[byte] & bit > 0)
    np.bitwise_or.at(twice, byte[more], bit[more])
    np.bitwise_or.at(once, byte, bit)


def repeated_counters(docs: DataFrame, text_col: str, size: int, bits: int) -> np.ndarray:
    """The merged sketch: for each row a bit per counter, set where the count is two or more."""
    piece = min(PIECE, 1 << bits - 3)

    def count(batches):
        once, twice = np.zeros((2, ROWS, 1 << bits - 3), np.uint8)
        for batch in batches:
            for _, data, bounds in slices(batch[0]):
                _, _, owner, groups = windows(data, bounds, size)
                # A text counts once for a group that its neighbouring windows share.
                new = np.ones(len(groups), bool)
                new[1:] = (groups[1:] != groups[:-1]) | (owner[1:] != owner[:-1])
                for row, at in enumerate(counters(groups[new], bits)):
                    _raise(once[row], twice[row], at)
        once, twice = once.reshape(-1, piece), twice.reshape(-1, piece)
        used = np.flatnonzero(once.any(1))
        for k in used:
            yield pa.RecordBatch.from_pydict({"piece": [k], "once": [once[k].tobytes()], "twice": [twice[k].tobytes()]}, SCHEMA)

    def merge(batches):
        now, once, twice = None, None, None
        for batch in batches:
            for k, a, b in zip(batch["piece"].to_pylist(), batch["once"], batch["twice"]):
                a, b = np.frombuffer(a.as_buffer(), np.uint8), np.frombuffer(b.as_buffer(), np.uint8)
                if k != now:
                    if now is not None:
                        yield pa.RecordBatch.from_pydict({"piece": [now], "twice": [twice.tobytes()]}, MERGED)
                    now, once, twice = k, np.zeros_like(a), np.zeros_like(b)
                twice |= b | (once & a)
                once |= a
        if now is not None:
            yield pa.RecordBatch.from_pydict({"piece": [now], "twice": [twice.tobytes()]}, MERGED)

    SCHEMA = pa.schema([("piece", pa.int32()), ("once", pa.binary()), ("twice", pa.binary())])
    MERGED = pa.schema([("piece", pa.int32()), ("twice", pa.binary())])
    # A few partitions for each core, so that the number of sketches doesn't grow with the corpus.
    tasks = 3 * docs.sparkSession.sparkContext.defaultParallelism
    parts = docs.select(text_col).coalesce(tasks).mapInArrow(count, "piece int, once binary, twice binary")
    merged = parts.repartition("piece").sortWithinPartitions("piece").mapInArrow(merge, "piece int, twice binary")
    out = np.zeros((ROWS << bits - 3) // piece * piece, np.uint8).reshape(-1, piece)
    for row in merged.collect():
        out[row.piece] = np.frombuffer(row.twice, np.uint8)
    return out.reshape(ROWS, -1)


def _lots(batches, size: int, sketch: np.ndarray):
    """Windows that the sketch counts twice or more, in lots: ``(ids, versions, row, at, h1, h2, later)``.

    ``row`` is the number of the window's text in ``ids`` and ``versions``, ``at`` that of its
    first word. ``later`` is true where a text of the same lot with a smaller id has the window too.
    """
    bits = (sketch.shape[1] * 8 - 1).bit_length()
    for batch in batches:
        rank = pc.rank(batch[0], tiebreaker="dense").to_numpy()
        found, total = [], 0
        for first, data, bounds in slices(batch[1]):
            hashes, at, owner, groups = windows(data, bounds, size)
            maybe = np.ones(len(groups), bool)
            for row, k in enumerate(counters(groups, bits)):
                maybe &= (sketch[row][k >> 3] >> (k & 7).astype(np.uint8)) & 1 > 0
            hashes, groups = hashes[maybe], groups[maybe]
            found.append((first + owner[maybe], at[maybe].astype(np.int32), hashes.view(np.int64),
                          (mix(hashes ^ groups) >> np.uint64(32)).astype(np.uint32).view(np.int32)))
            total += len(hashes)
            if total < LOT and first + len(bounds) - 1 < len(batch):
                continue
            row, at, h1, h2 = map(np.concatenate, zip(*found))
            order = np.lexsort((rank[row], h2, h1))
            row, at, h1, h2 = row[order], at[order], h1[order], h2[order]
            new = np.ones(total, bool)
            new[1:] = (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])
            least = rank[row[new]][np.cumsum(new) - 1] if total else rank[:0]
            yield batch[0], batch[2], row, at, h1, h2, rank[row] > least
            found, total = [], 0


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = WINDOW) -> DataFrame:
    """``id, version, starts``: the first words of those windows that also start in a document with a smaller id.

    ``version`` is the hash of the text, as one id may have several.
    """
    text_bytes = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    sketch = repeated_counters(docs, text_col, size, sketch_bits(text_bytes))

    # Texts that one task holds together settle most windows between them. So a window found in a third
    # of all texts leaves a task only once a lot, for the smallest id there.
    def settled(batches):
        for ids, versions, row, at, _, _, later in _lots(batches, size, sketch):
            row, at = row[later], at[later]
            order = np.argsort(row, kind="stable")
            rows, heads = np.unique(row[order], return_index=True)
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(rows)), versions.take(pa.array(rows)), pa.ListArray.from_arrays(
                np.r_[heads, len(row)].astype(np.int32), at[order])], ["id", "version", "starts"])

    def open_(batches):
        for ids, versions, row, at, h1, h2, later in _lots(batches, size, sketch):
            rows = pa.array(row[~later])
            yield pa.RecordBatch.from_arrays([ids.take(rows), versions.take(rows), *(pa.array(x[~later]) for x in (at, h1, h2))],
                                             ["id", "version", "at", "h1", "h2"])

    texts = docs.where(F.col(id_col).isNotNull()).select(id_col, text_col, F.hash(text_col))
    kind = "id %s, version int, " % docs.schema[id_col].dataType.simpleString()
    first = F.min("id").over(Window.partitionBy("h1", "h2"))
    later = (texts.mapInArrow(open_, kind + "at int, h1 long, h2 int").withColumn("first", first).where("id > first")
             .groupBy("id", "version").agg(F.collect_list("at").alias("starts")))
    return (later.unionByName(texts.mapInArrow(settled, kind + "starts array<int>"))
            .groupBy("id", "version").agg(F.flatten(F.collect_list("starts")).alias("starts")))


def _without(data: np.ndarray, bounds: np.ndarray, starts: pa.Array, size: int):
    """``(bytes, bounds, words, dropped)``: the texts without their repeated words, the others joined by single spaces."""
    word = byte_classes("words")[data] > 0
    head = word.copy()
    head[1:] &= ~word[:-1]
    inner = bounds[bounds < len(data)]
    head[inner] = word[inner]
    places = np.flatnonzero(head)
    before = np.searchsorted(places, bounds)
    n = np.diff(before)
    cover = np.zeros(len(places) + size + 1, np.int32)
    own = starts.value_lengths().fill_null(0).to_numpy()
    at = starts.flatten().to_numpy() + np.repeat(before[:-1], own)
    np.add.at(cover, at, 1)
    np.add.at(cover, at + size, -1)
    kept = cover[:len(places)].cumsum() == 0
    # Every word takes its bytes, and one more for the space before it.
    lengths = np.add.reduceat(word, places, dtype=np.int64) if len(places) else np.zeros(0, np.int64)
    number = np.repeat(np.arange(len(places)), lengths)
    letters = data[word][kept[number]]
    ends = np.cumsum(lengths[kept] + 1)
    out = np.full(len(letters) + kept.sum(), 32, np.uint8)
    filled = np.ones(len(out), bool)
    filled[ends - lengths[kept] - 1] = False
    out[filled] = letters
    # The first kept word of a text has no space before it.
    total = np.concatenate([[0], np.cumsum(kept)])[before]
    sizes = np.concatenate([[0], ends])[total]
    some = np.diff(total) > 0
    real = np.ones(len(out), bool)
    real[sizes[:-1][some]] = False
    return out[real], np.concatenate([[0], np.cumsum(np.diff(sizes) - some)]), n, n - np.diff(total)


def drop_passages(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  size: int = WINDOW) -> DataFrame:
    """``docs`` with only the words outside ``passages``, joined by single spaces, plus ``n_words`` and ``n_removed``."""
    @F.arrow_udf("text string, n_words long, n_removed long")
    def apply(texts: pa.Array, starts: pa.Array) -> pa.Array:
        parts = []
        for first, data, bounds in slices(texts):
            own = starts.slice(first, len(bounds) - 1)
            out, ends, n, removed = _without(data, bounds, own, size)
            text = pa.LargeStringArray.from_buffers(len(n), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(out))
            parts.append(pa.StructArray.from_arrays([text.cast(pa.string()), pa.array(n), pa.array(removed)],
                                                    ["text", "n_words", "n_removed"]))
        return pa.concat_arrays(parts)

    own = passages.select(F.col("id").alias("__id"), F.col("version").alias("__version"), F.col("starts").alias("__starts"))
    marked = docs.drop("n_words", "n_removed").join(
        own, (F.col(id_col) == F.col("__id")) & (F.hash(text_col) == F.col("__version")), "left")
    marked = marked.withColumn("__kept", apply(F.col(text_col), F.col("__starts")))
    return marked.withColumns({text_col: F.col("__kept.text"), "n_words": F.col("__kept.n_words"),
                               "n_removed": F.col("__kept.n_removed")}).drop("__id", "__version", "__starts", "__kept")


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = WINDOW) -> DataFrame:
    """``docs`` without the words of any window of ``size`` words that also starts in a document with a smaller id.

    Windows are judged on the texts as they come in. Kept words are joined by single
    spaces. ``n_words`` counts the words before, ``n_removed`` those taken out; input
    columns with these names are replaced. Null texts and texts without a word become
    empty. Shorter texts than a window stay whole. Rows that repeat an id count as one
    document and lose nothing to each other. Rows without an id lose nothing.
    """
    return drop_passages(docs, repeated_passages(docs, id_col, text_col, size), id_col, text_col, size)
