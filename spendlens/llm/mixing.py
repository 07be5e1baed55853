"""Mixing documents so that domain shares of all tokens meet target weights.

A classifier learnt from a table of labelled documents gives each document a
probability for every domain, so a document may belong to several in part. A
document's rate is how often it enters the mix. Projected gradient steps from a
rate of 1 fit nonnegative rates by least squares, until the expected tokens of each
domain meet their target.

The classifier is a naive Bayes over binned features: marks, capitals, word length,
and which domain's vocabulary a text is closest to, by how much. Its tables are a few
numbers a domain. Documents with the same bins have the same probabilities and so the
same rate, and are fitted as one.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.training import sample_texts
from spendlens.session import cut

BINS = 12
#: Words are counted by a hash of so many values, in at most so many labelled texts.
WORD_HASHES = 1 << 13
MAX_TRAINING_ROWS = 10_000
#: Words of the whole sample that each domain's vocabulary starts from.
SHARED_WORDS = 1000
#: Bins of how much closer a text is to one vocabulary than to the next; each is four times as wide as the last.
LEADS = 6
STEPS = 20
TOLERANCE = 1e-4
FEATURES = ("marks", "capitals", "letters", "vocabulary")


def count_words(text: Column) -> Column:
    """Words of a text, parted by runs of blanks; at least 1."""
    return F.greatest(F.lit(1), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))).cast("long")


def hashed_words(text: Column) -> Column:
    """Array of a hash below ``WORD_HASHES`` for each word, whatever its case and the ASCII marks around it."""
    words = F.split(F.lower(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(WORD_HASHES)).cast("int"))


def _teaches(id_col: str) -> Column:
    """Half of the labelled documents teach the vocabularies, the others how far these can be trusted."""
    return F.pmod(F.xxhash64(id_col, F.lit("vocabulary")), F.lit(2)) == 0


def vocabularies(docs: DataFrame, labels: DataFrame, domains: list[str], id_col: str, text_col: str) -> np.ndarray:
    """For each word hash and domain, the log of how much likelier it is there than in all labelled texts."""
    known = labels.where(F.col("domain").isin(domains) & _teaches(id_col))
    sample = sample_texts(docs, known, "domain", MAX_TRAINING_ROWS, id_col, text_col)
    rows = sample.select("label", F.explode(hashed_words(F.col("text"))).alias("word")).groupBy("label", "word").count()
    counts = np.zeros((WORD_HASHES, len(domains)))
    for label, word, n in rows.collect():
        counts[word, domains.index(label)] = n
    common = counts.sum(1, keepdims=True) / max(1.0, counts.sum())
    here = (counts + SHARED_WORDS * common) / (counts.sum(0) + SHARED_WORDS)
    return np.log(np.divide(here, common, out=np.ones_like(here), where=common > 0))


def closest_vocabulary(text: Column, weights: np.ndarray) -> Column:
    """``LEADS`` times the number of the domain whose words fit best, plus the bin of its lead."""
    domains = weights.shape[1]
    table = F.from_json(F.lit(json.dumps(weights.round(3).tolist())), "array<array<double>>")
    sums = F.aggregate(hashed_words(text), F.array(*[F.lit(0.0)] * domains),
                       lambda total, word: F.zip_with(total, table[word], lambda x, y: x + y))

    def binned(x: Column) -> Column:
        ranked = F.sort_array(x, asc=False)
        lead = F.floor(F.log(4.0, 1 + ranked[0] - ranked[min(1, domains - 1)]))
        return ((F.array_position(x, ranked[0]) - 1) * LEADS + F.least(F.lit(LEADS - 1), lead)).cast("int")

    return F.transform(F.array(sums), binned)[0]


def profiled(docs: DataFrame, text_col: str, weights: np.ndarray) -> DataFrame:
    """``docs`` with ``tokens`` and one bin for each feature; ``weights`` are the :func:`vocabularies`."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    marks = F.length(F.regexp_replace(text, r"[\p{L}\p{N}\x20\x09-\x0D]+", ""))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    binned = lambda x: F.least(F.lit(BINS - 1), F.floor(x)).cast("int")
    words = F.col("tokens")
    return (docs.withColumn("tokens", count_words(text))
            .withColumn("marks", binned(marks / words * 4))
            .withColumn("capitals", binned(capitals / words * 4))
            .withColumn("letters", binned(F.length(text) / words))
            .withColumn("vocabulary", closest_vocabulary(text, weights)))


def posteriors(profiles: DataFrame, labelled: DataFrame, domains: list[str]) -> Column:
    """Array of each domain's probability, in the order of ``domains``.

    ``labelled`` has the profile columns and ``domain``. Counts are smoothed by one,
    so domains without a label are merely improbable. A null bin doesn't count.
    """
    bins = {f: LEADS * len(domains) if f == "vocabulary" else BINS for f in FEATURES}
    cells = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("bin")) for f in FEATURES])
    rows = (labelled.where(F.col("domain").isin(domains)).select("domain", F.explode(cells).alias("cell"))
            .groupBy("domain", "cell.feature", "cell.bin").count().collect())
    seen = {(r["domain"], r["feature"], r["bin"]): r["count"] for r in rows}
    logs = []
    for d in domains:
        counts = {f: np.array([seen.get((d, f, b), 0) for b in range(bins[f])]) for f in FEATURES}
        terms = [F.lit(float(np.log(counts[FEATURES[0]].sum() + 1)))]
        for f, n in counts.items():
            table = np.log((n + 1) / (n.sum() + len(n))).tolist()
            terms.append(F.element_at(F.array(*map(F.lit, table)), F.col(f) + 1))
        logs.append(sum(terms[1:], terms[0]))
    weights = [1 / sum((F.exp(F.least(other - own, F.lit(500.0))) for other in logs), F.lit(0.0)) for own in logs]
    return F.array(*weights)


def fit_rates(groups: DataFrame, targets: list[float], total: float | None = None,
              whole: int | None = None) -> DataFrame:
    """``groups`` (``tokens``, ``p``) with a nonnegative ``rate`` each.

    ``total`` is how many tokens the mix shall have. By default no rate exceeds 1, and
    the mix is the largest that meets all targets. With ``whole``, the number of a
    domain, it is the one that takes all of this domain's text; a domain with less
    text than its target then enters with all it has. Each step moves all rates along the
    gradient, scaled by the curvature, and brings them back between their limits.
    """
    d = range(len(targets))
    share = np.array(targets, float) / sum(targets)
    moments = groups.agg(*[F.sum(F.col("tokens") * F.col("p")[i] * F.col("p")[j]).alias("g%d_%d" % (i, j))
                           for i in d for j in d]).first()
    curve = np.array([[moments["g%d_%d" % (i, j)] or 0.0 for j in d] for i in d])
    rated, goal, before = groups.withColumn("rate", F.lit(1.0)), None, None
    for _ in range(STEPS):
        now = rated.agg(*[F.sum(F.col("tokens") * F.col("rate") * F.col("p")[i]) for i in d]).first()
        have = np.array([x or 0.0 for x in now])
        if goal is None:
            full = have[share > 0] / share[share > 0] if whole is None else have[whole] / share[whole]
            goal = share * (float(np.min(full)) if total is None else total)
            goal = goal if whole is None else np.minimum(goal, have)
        close = TOLERANCE * max(goal.sum(), 1.0)
        if np.abs(goal - have).max() <= close or before is not None and np.abs(before - have).max() <= close / 10:
            break
        move = np.linalg.lstsq(curve, goal - have, rcond=1e-9)[0]
        step = sum((F.col("p")[i] * float(move[i]) for i in d), F.lit(0.0))
        rate = F.greatest(F.lit(0.0), F.col("rate") + step)
        rated = rated.withColumn("rate", F.least(F.lit(1.0), rate) if total is None else rate)
        before = have
    return rated


def _weights(docs: DataFrame, labels: DataFrame, targets: dict[str, float], id_col: str, text_col: str) -> np.ndarray:
    if not targets or min(targets.values()) < 0 or sum(targets.values()) <= 0:
        raise ValueError("targets must be nonnegative and not all zero")
    return vocabularies(docs, labels, list(targets), id_col, text_col)


def _rates(profiles: DataFrame, labels: DataFrame, targets: dict[str, float], total: float | None,
           whole: str | None, id_col: str) -> DataFrame:
    """``p`` and ``rate`` of each combination of features: their number has a limit, whatever the corpus size."""
    if whole is not None and (total is not None or not targets.get(whole)):
        raise ValueError("whole must be a domain with a target, and excludes total")
    labelled = profiles.join(labels.select(id_col, "domain"), id_col).withColumn(
        "vocabulary", F.when(~_teaches(id_col), F.col("vocabulary")))
    p = posteriors(profiles, labelled, list(targets))
    place = None if whole is None else list(targets).index(whole)
    groups = cut(profiles.groupBy(*FEATURES).agg(F.sum("tokens").alias("tokens")).withColumn("p", p))
    return F.broadcast(fit_rates(groups, list(targets.values()), total, place).drop("tokens"))


def _copies(id_col: str) -> Column:
    """The rate rounded up or down by a hash of the id."""
    chance = F.pmod(F.xxhash64(id_col, F.lit("mix")), F.lit(1 << 30)) / float(1 << 30)
    whole = F.floor("rate")
    return whole + (chance < F.col("rate") - whole).cast("long")


def mix(docs: DataFrame, labels: DataFrame, targets: dict[str, float], total: float | None = None,
        whole: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``id, tokens, p`` (domain probabilities), ``rate`` and ``copies``.

    ``labels`` has the id column and ``domain``; rows of other domains, without one
    or without a document don't count. ``copies`` meets the rate on average, and every
    run takes the same. Null and empty texts have one token. Rows repeated with their id
    are treated alike, and further columns are ignored. ``total`` and ``whole`` (a domain
    of which all text enters) size the mix, see :func:`fit_rates`.
    """
    weights = _weights(docs, labels, targets, id_col, text_col)
    profiles = cut(profiled(docs.select(id_col, text_col), text_col, weights).drop(text_col))
    return profiles.join(_rates(profiles, labels, targets, total, whole, id_col), list(FEATURES)).select(
        id_col, "tokens", "p", "rate", _copies(id_col).alias("copies"))


def take(docs: DataFrame, labels: DataFrame, targets: dict[str, float], total: float | None = None,
         whole: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The mixed corpus: each row of ``docs``, with all its columns, as often as :func:`mix` says.

    Rates are looked up by the text's features, so no text is shuffled and rows
    without an id take part too.
    """
    weights = _weights(docs, labels, targets, id_col, text_col)
    profiles = cut(profiled(docs.select(id_col, text_col), text_col, weights).drop(text_col))
    rows = profiled(docs.select(id_col, text_col, F.struct(*docs.columns).alias("__row")), text_col, weights)
    copies = rows.join(_rates(profiles, labels, targets, total, whole, id_col), list(FEATURES)).withColumn(
        "copies", _copies(id_col)).where("copies > 0")
    return copies.select("__row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("__row.*")
