"""Score how toxic a text is with a factorization machine over hashed terms.

A linear model adds up single words.  The factorization machine also gives
every term a short vector, and the product of two terms' vectors tells what
they mean together: an insult next to a group's name weighs more than both do
alone.  Terms are words and their first letters, so that inflected forms of a
known insult count too.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm import text as T

TRAINING_DOCUMENTS = 20_000
TERM_BITS = 20
STEM_BYTES = 5
MOST_TERMS = 4096
MOST_PAIRED = 1500
#: A pair of terms counts if each of its four cases has so many documents.
LEAST_COUNT = 10
#: Standard errors by which a pair departs from adding up: chance hardly gives as many among a million pairs.
CERTAIN = 6.0
DOCUMENTS_AT_ONCE = 1024
FACTORS = 4
THRESHOLD = 0.7

_WORD = T.byte_class((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


class Toxicity(NamedTuple):
    """A factorization machine: the terms that it knows, sorted, with their weights and factors."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, terms: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
        """Probabilities for rows that contain the given terms, each once a row."""
        if not len(self.terms):
            return np.full(n_rows, 1 / (1 + np.exp(-self.bias)))
        place = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        known = self.terms[place] == terms
        return 1 / (1 + np.exp(-_margin(self, place[known], rows[known], n_rows)[0]))


def _margin(model: Toxicity, place: np.ndarray, rows: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of each row, and the sums of its terms' factors."""
    linear = np.bincount(rows, model.weights[place], n_rows)
    v = model.factors[place]
    total = np.stack([np.bincount(rows, v[:, k], n_rows) for k in range(v.shape[1])], axis=1)
    squares = np.bincount(rows, (v * v).sum(1), n_rows)
    return np.clip(model.bias + linear + ((total * total).sum(1) - squares) / 2, -30, 30), total


def terms_of(piece: T.Texts) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed terms of each row, and the rows that they belong to."""
    found = T.words(piece, _WORD)
    hasher = T.Hasher(piece.data, fold_case=True)
    whole = hasher.spans(found.starts, found.ends)
    long = np.flatnonzero(found.ends - found.starts > STEM_BYTES)
    stems = T.mix(hasher.spans(found.starts[long], found.starts[long] + STEM_BYTES))
    owners = found.owners()
    keys = np.concatenate([whole, stems]) >> np.uint64(64 - TERM_BITS)
    both = np.unique(np.concatenate([owners, owners[long]]).astype(np.uint64) << np.uint64(TERM_BITS) | keys)
    return (both & np.uint64((1 << TERM_BITS) - 1)).astype(np.int64), (both >> np.uint64(TERM_BITS)).astype(np.int64)


def _interacting(flat: np.ndarray, rows: np.ndarray, toxic: np.ndarray, seen: np.ndarray, most: int) -> np.ndarray:
    """Terms that tell more together with another term than both do alone.

    For each pair of the ``most`` most frequent terms, the toxic shares of
    documents with both, one or none of them are compared: where terms only
    add up, the share with both exceeds that with one as much as that with
    the other exceeds that with none.  Pairs that depart from this by far
    more than chance would are taken.
    """
    n, n_toxic = len(toxic), float(toxic.sum())
    terms = np.sort(np.argsort(-np.where(seen < n, seen, 0), kind="stable")[:most])
    terms = terms[seen[terms] >= LEAST_COUNT]
    place = np.minimum(np.searchsorted(terms, flat), max(len(terms) - 1, 0))
    known = terms[place] == flat if len(terms) else np.zeros(len(flat), bool)
    place, rows = place[known], rows[known]
    both, both_toxic = np.zeros((2, len(terms), len(terms)), np.float32)
    edges = np.searchsorted(rows, np.arange(0, n + DOCUMENTS_AT_ONCE, DOCUMENTS_AT_ONCE))
    for k, (low, high) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
        first = k * DOCUMENTS_AT_ONCE
        present = np.zeros((min(DOCUMENTS_AT_ONCE, n - first), len(terms)), np.float32)
        present[rows[low:high] - first, place[low:high]] = 1
        both += present.T @ present
        marked = present[toxic[first : first + DOCUMENTS_AT_ONCE]]
        both_toxic += marked.T @ marked
    found = np.zeros(len(terms), bool)
    alone, alone_toxic = both.diagonal().copy(), both_toxic.diagonal().copy()
    for k in range(len(terms)):
        counts = [both[k], alone[k] - both[k], alone - both[k], n - alone[k] - alone + both[k]]
        hits = [both_toxic[k], alone_toxic[k] - both_toxic[k], alone_toxic - both_toxic[k], n_toxic - alone_toxic[k] - alone_toxic + both_toxic[k]]
        shares = [(h + 0.5) / (c + 1) for h, c in zip(hits, counts, strict=True)]
        spread = sum(p * (1 - p) / (c + 1) for p, c in zip(shares, counts, strict=True))
        apart = np.abs(shares[0] - shares[1] - shares[2] + shares[3]) / np.sqrt(spread)
        certain = (apart > CERTAIN) & (np.min(counts, axis=0) >= LEAST_COUNT)
        certain[k] = False
        found |= certain
    return terms[found]


def fit_toxicity(terms: list[np.ndarray], toxic: np.ndarray, steps: int = 300, most_terms: int = MOST_TERMS, most_paired: int = MOST_PAIRED) -> Toxicity:
    """Fit the machine on the terms of labelled documents.

    Terms take part if their presence differs clearly between the classes
    (the ``most_terms`` clearest ones), or if they do so together with another
    term (among the ``most_paired`` most frequent ones).  Only the latter have
    factors; others just add their weight.  With one class alone, or no
    documents, the score is the smoothed share of toxic ones.
    """
    n, n_toxic = len(toxic), int(toxic.sum())
    share = (n_toxic + 0.5) / (n + 10)
    bias = float(np.log(share / (1 - share)))
    nothing = Toxicity(np.zeros(0, np.int64), bias, np.zeros(0), np.zeros((0, FACTORS)))
    if not n_toxic or n_toxic == n:
        return nothing
    flat, rows = np.concatenate(terms), np.repeat(np.arange(n), [len(t) for t in terms])
    seen = np.bincount(flat, minlength=1 << TERM_BITS)
    with_toxic = np.bincount(flat, toxic[rows], minlength=1 << TERM_BITS)
    expected = seen * n_toxic / n
    gain = np.where((seen >= 3) & (seen < n), np.abs(with_toxic - expected) / np.sqrt(expected * (1 - n_toxic / n) + 0.1), 0)
    clear = np.argsort(-gain, kind="stable")[:most_terms]
    paired = _interacting(flat, rows, toxic, seen, most_paired)
    chosen = np.union1d(clear[gain[clear] > 2.5], paired)
    if not len(chosen):
        return nothing
    place = np.minimum(np.searchsorted(chosen, flat), len(chosen) - 1)
    known = chosen[place] == flat
    place, rows = place[known], rows[known]
    has_factors = np.isin(chosen, paired)
    inner = has_factors[place]
    pair_place, pair_rows = place[inner], rows[inner]
    factors = np.where(has_factors[:, None], np.random.default_rng(0).normal(0, 0.3, (len(chosen), FACTORS)), 0)
    model = Toxicity(chosen, bias, np.zeros(len(chosen)), factors)
    target, importance = toxic.astype(float), np.where(toxic, 0.5 / n_toxic, 0.5 / (n - n_toxic))
    moments = np.zeros((2, len(chosen), FACTORS + 1))
    for step in range(1, steps + 1):
        margin, total = _margin(model, place, rows, n)
        error = (1 / (1 + np.exp(-margin)) - target) * importance
        slope = np.zeros((len(chosen), FACTORS + 1))
        slope[:, 0] = np.bincount(place, error[rows], len(chosen)) + 1e-5 * model.weights
        for k in range(FACTORS if len(paired) else 0):
            pull = error[pair_rows] * (total[pair_rows, k] - model.factors[pair_place, k])
            slope[:, k + 1] = np.bincount(pair_place, pull, len(chosen)) + 1e-4 * model.factors[:, k]
        moments[0] = 0.9 * moments[0] + 0.1 * slope
        moments[1] = 0.99 * moments[1] + 0.01 * slope**2
        move = 0.05 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-6)
        model = Toxicity(chosen, model.bias - 2.0 * float(error.sum()), model.weights - move[:, 0], model.factors - move[:, 1:] * has_factors[:, None])
    return model


def learn_toxicity(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> Toxicity:
    """Fit on about ``most`` labelled documents at most, chosen by a hash of their id.

    ``labels`` has doc_id and toxic (0 or 1; others are ignored).  A document
    labelled both ways counts as toxic.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, most / max(known.count(), 1))
    chosen = {r.doc_id: r.toxic for r in known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003).collect()}
    picked = docs.sparkSession.sparkContext.broadcast(chosen)

    def gather(piece: T.Texts) -> list:
        ids = piece.rows.column(piece.rows.schema.get_field_index("doc_id")).to_pylist()
        out: list[bytes | None] = [None] * len(ids)
        if any(i in picked.value for i in ids):
            terms, rows = terms_of(piece)
            edges = np.searchsorted(rows, np.arange(len(ids) + 1))
            out = [terms[a:b].astype(np.int32).tobytes() if i in picked.value else None for i, a, b in zip(ids, edges[:-1], edges[1:], strict=True)]
        return [out]

    found = T.with_columns(docs.where("doc_id is not null"), gather, "terms binary", keep=["doc_id"]).where("terms is not null").orderBy("doc_id").collect()
    return fit_toxicity([np.frombuffer(r.terms, np.int32) for r in found], np.array([chosen[r.doc_id] == 1 for r in found], bool))


def score_toxicity(docs: DataFrame, model: Toxicity, *, threshold: float = THRESHOLD, keep: list[str] | None = None) -> DataFrame:
    """Append score (0 to 1, higher is more toxic) and predicted (1 from ``threshold`` on) to each row of ``docs``.

    They replace columns of the same names.  Null and empty texts score like
    a text without any known term.
    """
    def score(piece: T.Texts) -> list:
        found = model.score(*terms_of(piece), piece.rows.num_rows)
        return [found, (found >= threshold).astype(np.int32)]

    return T.with_columns(docs, score, "score double, predicted int", keep=keep)


def toxicity_report(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a third of the ids is held out from learning."""
    docs, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = learn_toxicity(docs, labels.where(~held_out))
    return score_toxicity(docs, model, keep=["doc_id"]).select("doc_id", held_out.alias("held_out"), "score", "predicted")
