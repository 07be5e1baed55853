"""Detection of benchmark passages in training texts, edited copies included.

Rare word trigrams of the benchmark items seed the search: an item's trigrams are
ranked by how improbable their words are in the whole corpus, and the commonest
are left out. Where a text holds a seed, the item is aligned with the words around
it by Smith-Waterman, which tolerates replaced, added and missing words. Common words
weigh less in it, so a phrase that anyone writes isn't a match. Items too short for a
trigram match texts that consist of them.

The benchmark is a stated query set. It is searched in blocks of bounded size, each
of which is sent to all tasks, so texts are never shuffled or compared in pairs.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from spendlens.llm.textops import ngrams, slices, token_hashes

GRAM = 3
#: Items searched at a time, and the bits of surprise at which a trigram always counts as rare.
BLOCK_ITEMS = 10_000
RARE_BITS = 30.0
#: Least score of an alignment by the item's weight (a full copy has 1), and the weight of matching words, less
#: penalties, that is enough for an item of any length. A word of average or greater rarity weighs 1.
THRESHOLD = 0.45
RUN_WORDS = 8
MISMATCH, GAP = 0.5, 0.5
#: Cells of alignment worked on at once.
CELLS = 1 << 20


def plain(texts: pa.Array) -> pa.Array:
    """The texts with one form for each letter, whatever its case and encoding, and marks beyond ASCII as spaces."""
    folded = pc.utf8_normalize(pc.utf8_lower(pc.utf8_upper(texts.cast(pa.large_string()))), "NFKC")
    return pc.replace_substring_regex(pc.replace_substring(folded, "ß", "ss"), r"[^\x00-\x7F\p{L}\p{M}\p{N}]+", " ")


def _words(texts: pa.Array):
    for first, data, bounds in slices(plain(texts), lower=True):
        words, owner = token_hashes(data, bounds, "letters")
        yield first, words, owner, len(bounds) - 1


def item_words(texts: list[str]) -> list[np.ndarray]:
    out: list[np.ndarray] = []
    for _, words, owner, n in _words(pa.array(texts, pa.large_string())):
        out += np.split(words, np.searchsorted(owner, np.arange(1, n)))
    return out


def word_counts(docs: DataFrame, text_col: str, vocabulary: np.ndarray) -> tuple[np.ndarray, int]:
    """How often each word of the sorted ``vocabulary`` occurs in all texts, and all words."""
    def run(batches):
        counts = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            for _, words, _, _ in _words(batch[0]):
                at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
                counts += np.bincount(np.where(vocabulary[at] == words, at, len(vocabulary)), minlength=len(counts))
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"at": at, "n": counts[at]})

    rows = docs.select(text_col).mapInArrow(run, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(len(vocabulary) + 1, np.int64)
    for r in rows:
        counts[r.at] = r.n
    return counts[:-1], int(counts.sum())


def surprise(counts: np.ndarray, total: int) -> np.ndarray:
    """Bits of surprise of words that occur so often among ``total``."""
    return -np.log2((counts + 1) / (total + len(counts)))


def word_weights(items: list[np.ndarray], vocabulary: np.ndarray, bits: np.ndarray) -> list[np.ndarray]:
    """Each item word's bits by the average of all, 1 at most."""
    own = [bits[np.searchsorted(vocabulary, words)] for words in items]
    return [np.minimum(1, x / np.concatenate(own).mean()).astype(np.float32) for x in own]


def rare_seeds(items: list[np.ndarray], vocabulary: np.ndarray, bits: np.ndarray, total: int):
    """Sorted trigram hashes with item and place: all very rare ones, and the rarest half of each item's.

    In a small corpus, one that its words would form less than once by chance is very rare.
    """
    rare = min(RARE_BITS, np.log2(total + 1))
    found = []
    for i, words in enumerate(items):
        grams, at = ngrams(words, np.zeros(len(words), np.int64), GRAM)
        if len(grams):
            own = np.convolve(bits[np.searchsorted(vocabulary, words)], np.ones(GRAM), "valid")
            keep = own >= min(rare, np.median(own))
            found.append((grams[keep], np.full(keep.sum(), i), at[keep]))
    seeds, item, place = (np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.uint64),) * 3
    order = np.argsort(seeds, kind="stable")
    return seeds[order], item[order].astype(np.int64), place[order].astype(np.int64)


def align(item: np.ndarray, weight: np.ndarray, window: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment score of each row of ``item`` and ``window``, and the column where it ends.

    ``weight`` is what each word of ``item`` adds if it matches; 0 for padding.
    """
    across = GAP * np.arange(window.shape[1], dtype=np.float32)
    above = np.zeros(window.shape, np.float32)
    best, end = np.zeros(len(item), np.float32), np.zeros(len(item), np.int64)
    rows = np.arange(len(item))
    for i in range(item.shape[1]):
        own = weight[:, i:i + 1]
        now = np.where(window == item[:, i:i + 1], own, -MISMATCH * own).astype(np.float32)
        now[:, 1:] += above[:, :-1]
        np.maximum(now, above - np.float32(GAP) * own, out=now)
        np.maximum(now, 0, out=now)
        above = np.maximum.accumulate(now + across, axis=1) - across
        column = above.argmax(1)
        score = above[rows, column]
        end = np.where(score > best, column, end)
        best = np.maximum(best, score)
    return best, end


def _candidates(words, owner, seeds, item, place):
    """``(text, item, first word of the window)`` for each item and diagonal with a seed."""
    grams, at = ngrams(words, owner, GRAM)
    maybe = np.zeros(1 << 16, bool)
    maybe[(seeds >> np.uint64(48)).astype(np.int64)] = True
    hit = np.flatnonzero(maybe[(grams >> np.uint64(48)).astype(np.int64)])
    low, high = np.searchsorted(seeds, grams[hit]), np.searchsorted(seeds, grams[hit], "right")
    n = high - low
    at = np.repeat(at[hit], n)
    seed = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
    found = np.stack([owner[at], item[seed], (at - place[seed]) // 8 * 8], axis=1)
    return np.unique(found, axis=0)


def find_passages(texts: pa.Array, items: list[np.ndarray], weights: list[np.ndarray], seeds, threshold: float,
                  run_words: float) -> dict[tuple[int, int], tuple]:
    """Best ``(score, last word)`` of each text and item that align at ``threshold`` or by ``run_words``, or more."""
    found: dict[tuple[int, int], tuple] = {}
    sizes = np.array([len(w) for w in items])
    total = np.array([w.sum() for w in weights])
    least = np.minimum(threshold, run_words / np.maximum(total, 1e-9))
    short: dict[tuple, list[int]] = {}
    for i in np.flatnonzero((sizes > 0) & (sizes < GRAM)):
        short.setdefault(tuple(items[i]), []).append(int(i))
    for first, words, owner, n in _words(texts):
        count = np.bincount(owner, minlength=n)
        for text in np.flatnonzero((count > 0) & (count < GRAM)) if short else ():
            for i in short.get(tuple(words[owner == text]), ()):
                found[first + int(text), i] = 1.0, int(count[text]) - 1
        todo = _candidates(words, owner, *seeds) if len(seeds[0]) else np.empty((0, 3), np.int64)
        todo = todo[np.argsort(sizes[todo[:, 1]], kind="stable")]
        heads = np.searchsorted(owner, np.arange(n + 1))
        while len(todo):
            # As many alignments at once as fit; items are of like length.
            cells = 2 * sizes[todo[:, 1]] ** 2 * np.arange(1, len(todo) + 1)
            part, todo = np.split(todo, [max(1, int(np.searchsorted(cells, 32 * CELLS)))])
            m = int(sizes[part[-1, 1]])
            item, weight = np.zeros((len(part), m), np.uint64), np.zeros((len(part), m), np.float32)
            for row, i in enumerate(part[:, 1]):
                item[row, :sizes[i]], weight[row, :sizes[i]] = items[i], weights[i]
            at = part[:, 2:] - m // 2 + np.arange(2 * m + 8)
            inside = (at >= heads[part[:, 0]][:, None]) & (at < heads[part[:, 0] + 1][:, None])
            window = np.where(inside, words[np.clip(at, 0, len(words) - 1)], np.uint64(1))
            score, end = align(item, weight, window)
            for (text, i, _), s, last in zip(part, np.round(score / total[part[:, 1]], 4), at[np.arange(len(part)), end]):
                if s >= least[i]:
                    key = (first + int(text), int(i))
                    found[key] = max(found.get(key, (0.0, 0)), (float(s), int(last - heads[text])))
    return found


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_id: str = "item_id", item_text: str = "text", threshold: float = THRESHOLD,
                       run_words: float = RUN_WORDS, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """``id, item_id, score, last_word``: each text that holds a benchmark item, whole, edited or in part.

    ``score`` is 1 for a full copy, and ``last_word`` is where the best match ends,
    counted in words from 0. A match counts from ``threshold`` on, or if its words
    weigh ``run_words`` more than its penalties, so parts of long items are found too. Case
    and punctuation don't matter. Null and empty texts hold nothing. An item of fewer than
    three words is found only where it is the whole text. Repeated rows and items are
    reported each. Texts of any length are searched as a whole. Further columns are ignored.
    """
    spark = docs.sparkSession
    schema = "%s %s, %s %s, score double, last_word long" % (
        id_col, docs.schema[id_col].dataType.simpleString(), item_id, benchmark.schema[item_id].dataType.simpleString())
    texts = docs.select(id_col, text_col)
    rows = benchmark.select(item_id, item_text).where(F.col(item_text).isNotNull()).toLocalIterator()
    found, block = [spark.createDataFrame([], schema)], []
    for row in rows:
        block.append(row)
        if len(block) == block_items:
            found.append(_search(texts, block, schema, threshold, run_words))
            block = []
    if block:
        found.append(_search(texts, block, schema, threshold, run_words))
    return reduce(DataFrame.unionByName, found)


def _search(texts: DataFrame, block: list, schema: str, threshold: float, run_words: float) -> DataFrame:
    ids, items = [r[0] for r in block], item_words([r[1] for r in block])
    vocabulary = np.unique(np.concatenate(items))
    if not len(vocabulary):
        return texts.sparkSession.createDataFrame([], schema)
    counts, total = word_counts(texts, texts.columns[1], vocabulary)
    bits = surprise(counts, total)
    weights, seeds = word_weights(items, vocabulary, bits), rare_seeds(items, vocabulary, bits, total)
    sent = texts.sparkSession.sparkContext.broadcast((ids, items, weights, seeds))

    out = to_arrow_schema(texts.sparkSession.createDataFrame([], schema).schema)

    def run(batches):
        ids, *search = sent.value
        for batch in batches:
            found = find_passages(batch[1], *search, threshold, run_words)
            rows = [(batch[0][t].as_py(), ids[i], *best) for (t, i), best in found.items()]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], f.type) for k, f in enumerate(out)], schema=out)

    return texts.mapInArrow(run, schema)
