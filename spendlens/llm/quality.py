"""Text quality scores from hashed word n-grams.

A logistic regression over hashed one- and two-token counts is trained with
follow-the-regularised-leader updates (per-coordinate step sizes, L1 and L2
penalties). The weights are one vector of fixed length; a score is the sparse dot
product of a text's counts with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.textops import ngrams, slices, token_hashes
from spendlens.llm.training import in_order, sample_texts

BITS = 18
MAX_TRAINING_ROWS = 10_000
ALPHA, BETA, L1, L2, EPOCHS = 0.5, 1.0, 0.02, 0.01, 3


def features(texts: pa.Array, bits: int = BITS) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per slice of texts: ``(row, bucket, value)``; a row's values have length 1.

    Tokens are runs of letters and digits, and runs of other marks, so case and
    punctuation habits count as much as words.
    """
    for first, data, bounds in slices(texts):
        one, owner = token_hashes(data, bounds, "marks")
        two, at = ngrams(one, owner, 2)
        row = np.concatenate([owner, owner[at]])
        code = (row.astype(np.uint64) << np.uint64(bits)) | (np.concatenate([one, two]) >> np.uint64(64 - bits))
        code, count = np.unique(code, return_counts=True)
        row = (code >> np.uint64(bits)).astype(np.int64)
        norm = np.sqrt(np.bincount(row, count.astype(float) ** 2, len(bounds) - 1))
        yield row + first, (code & np.uint64((1 << bits) - 1)).astype(np.int64), count / norm[row]


def train(texts: pa.Array, labels: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Weights per bucket, and the bias last."""
    examples = []
    for row, bucket, value in features(texts, bits):
        cuts = np.flatnonzero(np.diff(row)) + 1
        examples += zip(row[np.r_[0, cuts]] if len(row) else (), np.split(bucket.astype(np.int32), cuts),
                        np.split(value.astype(np.float32), cuts))
    z, n = np.zeros((1 << bits) + 1), np.zeros((1 << bits) + 1)

    def weights(at):
        zs = z[at]
        return np.where(np.abs(zs) > L1, (np.sign(zs) * L1 - zs) / ((BETA + np.sqrt(n[at])) / ALPHA + L2), 0.0)

    for _ in range(EPOCHS):
        for row, bucket, value in examples:
            at, x = np.append(bucket, 1 << bits), np.append(value, 1.0)
            w = weights(at)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - labels[row]) * x
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / ALPHA * w
            n[at] += g * g
    return weights(slice(None))


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = MAX_TRAINING_ROWS,
        bits: int = BITS) -> np.ndarray:
    """Weights learnt from at most ``max_rows`` labelled texts (0 or 1), in one task.

    Null labels are left out. Without any label all weights are 0 and every score is 0.5.
    """
    def run(batches):
        rows = pa.Table.from_batches(batches, pa.schema([("label", pa.int32()), ("text", pa.string())]))
        if len(rows):
            texts = rows["text"].cast(pa.large_string()).combine_chunks()
            w = train(texts, rows["label"].to_numpy(), bits)
            yield pa.RecordBatch.from_pydict({"weights": [w.astype(np.float32).tobytes()]})

    sample = in_order(sample_texts(docs, labels, label, max_rows))
    found = sample.select(F.col("label").cast("int"), "text").mapInArrow(run, "weights binary").collect()
    return np.frombuffer(found[0][0], np.float32) if found else np.zeros((1 << bits) + 1, np.float32)


def score(text: Column, weights: np.ndarray) -> Column:
    """Probability of label 1 for each text; null and empty texts get that of the bias alone."""
    bits = len(weights).bit_length() - 1

    @F.arrow_udf("double")
    def apply(texts: pa.Array) -> pa.Array:
        dot = np.zeros(len(texts))
        for row, bucket, value in features(texts, bits):
            dot += np.bincount(row, weights[bucket] * value, len(texts))
        return pa.array(1 / (1 + np.exp(-(dot + weights[-1]))))
    return apply(text)
