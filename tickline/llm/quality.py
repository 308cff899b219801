"""Keep documents whose lines are mostly content.

A linear-chain conditional random field labels each line of a document as
boilerplate or content from the line's shape; neighbouring lines influence
each other.  The share of words on content lines decides whether a document
stays.  Documents that are very short or mostly repetition fail beforehand.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm import text as T
from tickline.llm.sequences import viterbi

SYMBOLS = b"#*$%&|<>"
TRAINING_DOCUMENTS = 1000
LEAST_WORDS = 50
CONTENT_SHARE = 0.5

_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_MARK = T.byte_class((0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E))
_UPPER, _LOWER, _DIGIT = T.byte_class((0x41, 0x5A)), T.byte_class((0x61, 0x7A)), T.byte_class((0x30, 0x39))
_CHARACTER = ~T.byte_class((0x80, 0xBF))


class Lines(NamedTuple):
    """The lines with words of a piece: features, words on each, and each row's first line (one more than rows)."""

    features: np.ndarray
    n_words: np.ndarray
    first: np.ndarray


def measure(piece: T.Texts) -> tuple[dict[str, np.ndarray], Lines]:
    """Counts for each text, and the features of its lines."""
    data, offsets = piece.data, piece.offsets
    found = T.words(piece, T.NOT_BLANK)
    owners = found.owners()
    hasher = T.Hasher(data)
    hashes = hasher.spans(found.starts, found.ends)
    own = T.mix(owners.astype(np.uint64) + np.uint64(1))
    again = np.zeros(len(hashes), bool)
    if len(hashes) > 2:
        inside = np.flatnonzero(owners[:-2] == owners[2:])
        many, _ = T.repeats(T.windows(hashes, 3)[inside] ^ own[inside])
        again = T.covered(inside[many], inside[many] + 3, len(hashes))

    lines = T.runs(data != 0x0A, offsets)
    line_word = np.searchsorted(found.starts, np.append(lines.starts, len(data)))
    line_word[:-1] = np.searchsorted(found.starts, lines.starts)
    n_words = np.searchsorted(found.starts, lines.ends) - line_word[:-1]
    full = n_words > 0
    starts, ends, line_word, n_words = lines.starts[full], lines.ends[full], line_word[:-1][full], n_words[full]
    line_first = np.searchsorted(starts, offsets)
    line_own = T.mix(np.repeat(np.arange(len(offsets) - 1), np.diff(line_first)).astype(np.uint64) + np.uint64(1))
    _, dup = T.repeats(hasher.spans(starts, ends) ^ line_own)

    def count(table: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        total = np.zeros(len(data) + 1, np.int64)
        np.cumsum(table[data], out=total[1:])
        return total[high] - total[low]

    symbols = count(_SYMBOL, offsets[:-1], offsets[1:])
    characters = T.sums(count(_CHARACTER, found.starts, found.ends), found.first)
    size = np.maximum(ends - starts, 1)
    upper, lower = count(_UPPER, starts, ends), count(_LOWER, starts, ends)
    repeated = np.zeros(len(again) + 1, np.int64)
    np.cumsum(again, out=repeated[1:])
    features = np.stack([
        np.ones(len(size)), np.minimum(count(_SYMBOL, starts, ends) / n_words, 2), np.minimum(count(_MARK, starts, ends) / n_words, 2),
        upper / np.maximum(upper + lower, 1), count(_DIGIT, starts, ends) / size, (repeated[line_word + n_words] - repeated[line_word]) / n_words,
        dup.astype(float), (n_words < 4).astype(float), np.isin(data[ends - 1], list(b".!?:;\"'")).astype(float) if len(ends) else np.zeros(0),
        np.minimum(size / n_words, 30) / 10,
    ], axis=1)
    counts = {
        "n_words": np.diff(found.first), "word_chars": characters, "n_symbols": symbols,
        "n_dup_lines": T.sums(dup, line_first), "n_repeat_words": T.sums(again, found.first),
    }
    return counts, Lines(features, n_words, line_first)


class LineModel(NamedTuple):
    """Weights of a two-label chain (0 boilerplate, 1 content): line features to labels, and label to label."""

    weights: np.ndarray
    transitions: np.ndarray

    def labels(self, lines: Lines) -> np.ndarray:
        return viterbi(lines.features @ self.weights, lines.first, self.transitions)


#: Without labelled documents: lines full of symbols, capitals or repetition are boilerplate.
PLAIN = LineModel(np.array([[0, 3.0], [4, 0], [1, 0], [4, 0], [2, 0], [4, 0], [1, 0], [0, 0], [0, 0.5], [0, 0]], float), np.eye(2))


def _marginals(scores: np.ndarray, transitions: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities, and expected transitions summed up, of padded sequences (sequence, step, label)."""
    n, steps, _ = scores.shape
    inside = np.arange(steps) < length[:, None]
    forward, backward = np.zeros_like(scores), np.zeros_like(scores)
    forward[:, 0] = scores[:, 0]
    for t in range(1, steps):
        forward[:, t] = scores[:, t] + np.logaddexp.reduce(forward[:, t - 1, :, None] + transitions, axis=1)
    for t in range(steps - 2, -1, -1):
        following = np.logaddexp.reduce(transitions + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], axis=2)
        backward[:, t] = np.where(inside[:, t + 1, None], following, 0)
    joint = forward + backward
    total = np.logaddexp.reduce(joint, axis=2, keepdims=True)
    pairs = forward[:, :-1, :, None] + transitions + (scores + backward)[:, 1:, None, :] - total[:, 1:, :, None]
    return np.exp(joint - total) * inside[..., None], (np.exp(pairs) * inside[:, 1:, None, None]).sum((0, 1))


def fit_lines(features: list[np.ndarray], good: np.ndarray, steps: int = 60, longest: int = 20) -> LineModel:
    """Learn a line model from documents that are known to be good or bad as a whole.

    Every line of a good document is content.  A bad document has some
    boilerplate: at first all its lines count as such, then those that look
    unlike the lines of good documents.  Long documents are cut into runs of
    ``longest`` lines, which all take part.
    """
    if not len(good) or good.all() or not good.any():
        return PLAIN
    parts = [(f[k : k + longest], g) for f, g in zip(features, good, strict=True) for k in range(0, len(f), longest)]
    length = np.array([len(f) for f, _ in parts])
    inside = np.arange(length.max()) < length[:, None]
    x = np.zeros((*inside.shape, parts[0][0].shape[1]))
    x[inside] = np.concatenate([f for f, _ in parts])
    is_good = np.array([g for _, g in parts])
    content = np.where(is_good[:, None], inside, False)
    weights, transitions = np.zeros((x.shape[2], 2)), np.zeros((2, 2))
    for _ in range(3):
        truth = np.stack([~content & inside, content], axis=2).astype(float)
        balance = np.where(is_good, 0.5 / max(is_good.mean(), 1e-9), 0.5 / max(1 - is_good.mean(), 1e-9))[:, None, None]
        seen = np.einsum("nta,ntb->ab", truth[:, :-1], truth[:, 1:])
        momentum = [np.zeros_like(weights), np.zeros_like(transitions)]
        for _ in range(steps):
            guess, pairs = _marginals(x @ weights, transitions, length)
            slopes = [np.einsum("ntf,ntl->fl", x, (truth - guess) * balance) / inside.sum() - 1e-4 * weights, (seen - pairs) / inside.sum() - 1e-2 * transitions]
            momentum = [0.9 * m + s for m, s in zip(momentum, slopes, strict=True)]
            weights, transitions = weights + 0.5 * momentum[0], transitions + 0.5 * momentum[1]
        odds = x @ (weights[:, 1] - weights[:, 0])
        content = inside & (is_good[:, None] | (odds > 0))
    return LineModel(weights, transitions)


def learn_line_model(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> LineModel:
    """Fit the line model on about ``most`` labelled documents at most, chosen by a hash of their id."""
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    share = min(1.0, most / max(known.count(), 1))
    chosen = {r.doc_id: r.quality for r in known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003).collect()}
    picked = docs.sparkSession.sparkContext.broadcast(chosen)

    def gather(piece: T.Texts) -> list:
        ids = piece.rows.column(piece.rows.schema.get_field_index("doc_id")).to_pylist()
        mine = [k for k, i in enumerate(ids) if i in picked.value]
        out: list[bytes | None] = [None] * len(ids)
        if mine:
            lines = measure(piece)[1]
            for k in mine:
                out[k] = lines.features[lines.first[k] : lines.first[k + 1]].astype(np.float32).tobytes()
        return [out]

    rows = T.with_columns(docs.where("doc_id is not null"), gather, "line_features binary", keep=["doc_id"]).where(F.length("line_features") > 0).collect()
    width = PLAIN.weights.shape[0]
    features = [np.frombuffer(r.line_features, np.float32).reshape(-1, width).astype(float) for r in rows]
    return fit_lines(features, np.array([chosen[r.doc_id] == 1 for r in rows], bool))


def judge_quality(docs: DataFrame, model: LineModel = PLAIN, *, content_share: float = CONTENT_SHARE, keep: list[str] | None = None) -> DataFrame:
    """Append word and line counts, the content share and the verdict to each row of ``docs``.

    Adds n_words, word_chars (characters within words), n_symbols (of
    ``#*$%&|<>``), n_dup_lines (lines equal to an earlier one),
    n_repeat_words (words inside three-word runs found twice or more),
    content_words, base_failed (under 50 words, or more than half repeated)
    and kept.  A null, empty or blank text has zero words and fails.  Columns
    with these names are replaced.
    """
    def judge(piece: T.Texts) -> list:
        counts, lines = measure(piece)
        content = T.sums(np.where(model.labels(lines) == 1, lines.n_words, 0), lines.first)
        n, repeated = counts["n_words"], counts["n_repeat_words"]
        failed = (n < LEAST_WORDS) | (100 * repeated > 50 * n)
        return [*counts.values(), content, failed, ~failed & (content >= content_share * n)]

    return T.with_columns(
        docs, judge, "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, content_words long, base_failed boolean, kept boolean", keep=keep
    )


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    judged = judge_quality(docs, learn_line_model(docs, labels), keep=["doc_id"])
    return judged.select(*[c for c in judged.columns if c != "content_words"], "content_words")
