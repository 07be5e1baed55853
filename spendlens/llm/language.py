"""Language identification for texts that may mix languages.

Each language has a table of log probabilities of hashed three-byte grams. Every
word gets a likelihood under each language, and expectation-maximisation finds the
language proportions of the document. The set of languages is the one with the
best likelihood after a penalty for each further language.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.textops import byte_classes, slices
from spendlens.llm.training import in_order, sample_texts

BITS = 16
MAX_TRAINING_ROWS = 10_000
ITERATIONS = 8
#: Log likelihood that a further language must add, per logarithm of the word count.
PENALTY = 3.0
UNKNOWN = "und"
RESULT = "struct<lang:string, score:double, languages:array<struct<lang:string, share:double>>>"


def grams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed three-byte grams of the letters, where each word starts among them, and its text.

    A gram at either end of a text holds nothing of the text beside it.
    """
    letter = (byte_classes("letters")[data] > 0) & ((data < 48) | (data > 57))
    clean = np.where(letter, data, 0).astype(np.uint32)
    clean[1:][clean[:-1] == 0xC3] |= 0x20  # capitals of Latin-1 in UTF-8
    before, after = np.roll(clean, 1), np.roll(clean, -1)
    edges = bounds[bounds < len(data)]
    before[edges] = after[edges - 1] = 0
    at = np.flatnonzero(clean)
    code = ((before[at] << np.uint32(16)) | (clean[at] << np.uint32(8)) | after[at]) * np.uint32(0x9E3779B1)
    text_start = np.zeros(len(data) + 1, bool)
    text_start[bounds] = True
    starts = np.flatnonzero((np.diff(at, prepend=-2) > 1) | text_start[at])
    return code >> np.uint32(32 - BITS), starts, np.searchsorted(bounds, at[starts], "right") - 1


def fit(docs: DataFrame, labels: DataFrame, label: str = "lang", max_rows: int = MAX_TRAINING_ROWS) -> dict:
    """Per language, log probabilities of the grams, from at most ``max_rows`` labelled texts."""
    def run(batches):
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch["label"].to_pylist(), object)
            for name in sorted(set(names)):
                total = counts.setdefault(name, np.zeros(1 << BITS, np.int64))
                for _, data, bounds in slices(batch["text"].filter(pa.array(names == name)), lower=True):
                    total += np.bincount(grams(data, bounds)[0], minlength=1 << BITS)
        tables = [np.log((c + 0.5) / (c.sum() + 0.5 * len(c))).astype(np.float32).tobytes() for c in counts.values()]
        yield pa.RecordBatch.from_pydict({"lang": pa.array(list(counts), pa.string()),
                                          "log_p": pa.array(tables, pa.binary())})

    sample = in_order(sample_texts(docs, labels, label, max_rows))
    rows = sample.select(F.col("label").cast("string"), "text").mapInArrow(run, "lang string, log_p binary").collect()
    return {r.lang: np.frombuffer(r.log_p, np.float32) for r in sorted(rows)}


def _shares(p: np.ndarray, heads: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Language shares of each text by expectation-maximisation over its words."""
    share = np.full((len(heads), p.shape[1]), 1 / p.shape[1], np.float32)
    for _ in range(ITERATIONS):
        r = p * np.repeat(share, n, axis=0)
        r /= r.sum(1, keepdims=True)
        share = np.add.reduceat(r, heads) / n[:, None].astype(np.float32)
    return share


def mixtures(tables: np.ndarray, data: np.ndarray, bounds: np.ndarray):
    """``(texts, shares, score)`` for the texts of a slice that have a word.

    Shares outside the chosen language set are 0. The score is the largest share,
    or for a single language its probability against each other single one.
    """
    code, starts, owner = grams(data, bounds)
    if not len(starts):
        return np.empty(0, np.int64), np.empty((0, len(tables))), np.empty(0)
    log_p = np.stack([np.add.reduceat(t[code], starts) for t in tables], axis=1)
    p = np.exp(np.maximum(log_p - log_p.max(1, keepdims=True), -20))
    heads = np.flatnonzero(np.diff(owner, prepend=-1))
    n = np.diff(heads, append=len(owner))
    share = _shares(p, heads, n)
    rank = np.argsort(np.argsort(-share, axis=1, kind="stable"), axis=1)
    best = np.full(len(heads), -np.inf)
    chosen = np.zeros_like(share)
    for k in range(1, len(tables) + 1):
        part = np.where(rank < k, share, 0)
        part /= part.sum(1, keepdims=True)
        fit_k = np.add.reduceat(np.log((p * np.repeat(part, n, axis=0)).sum(1) + 1e-12), heads)
        fit_k -= PENALTY * (k - 1) * np.log1p(n)
        better = fit_k > best
        best[better], chosen[better] = fit_k[better], part[better]
    total = np.add.reduceat(log_p, heads, dtype=np.float64)
    top = chosen.argmax(1)
    alone = 1 / np.exp(np.minimum(total - total[np.arange(len(top)), top][:, None], 50)).sum(1)
    return owner[heads], chosen, np.where((chosen > 0).sum(1) > 1, chosen.max(1), alone)


def identify(text: Column, model: dict) -> Column:
    """``lang``, ``score`` (0 to 1) and ``languages`` with their shares for each text.

    Null texts, texts without a letter and all texts under an empty model are ``und`` with score 0.
    """
    names, tables = list(model), np.array(list(model.values()))

    @F.arrow_udf(RESULT)
    def apply(texts: pa.Array) -> pa.Array:
        out = [{"lang": UNKNOWN, "score": 0.0, "languages": []} for _ in range(len(texts))]
        for first, data, bounds in slices(texts, lower=True) if names else ():
            for i, shares, score in zip(*mixtures(tables, data, bounds)):
                found = [{"lang": names[k], "share": float(shares[k])} for k in np.argsort(-shares) if shares[k] > 0]
                out[first + i] = {"lang": found[0]["lang"], "score": min(1.0, float(score)), "languages": found}
        return pa.array(out, pa.struct([("lang", pa.string()), ("score", pa.float64()), (
            "languages", pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())])))]))

    return apply(F.when(text.rlike(r"\p{L}"), text))
