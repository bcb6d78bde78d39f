"""Toxicity scores from subword embeddings averaged into a linear softmax.

A text is a bag of character n-grams. Each n-gram has a vector; the vectors of a short span
of words are averaged and go into a two-class softmax. Vectors and softmax are trained
together in numpy. A misspelt word shares most n-grams with the word it hides, so it gets
nearly the same vector without having been seen.

One insult in a long article would vanish in an average over the whole text, so a document
scores as its most toxic span, and training spreads each document's label over its spans
by how toxic they look so far.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalake.llm.chargrams import byte_codes, gram_ids
from qalake.llm.tokens import text_blocks
from qalake.llm.training import balanced_sample, held_out, score_texts

ORDERS = (3, 4, 5)
BITS = 17
SPAN_WORDS = 3
_CODES = byte_codes()


def _bags(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """N-gram ids at each byte (one row per order), the byte where each word starts, and
    each text's first word. Texts are padded with a separator on both sides, so that words
    at their edges look like words inside."""
    lengths = np.diff(offsets)
    padded = offsets + 2 * np.arange(len(offsets))
    codes = np.zeros(padded[-1], np.uint32)
    inner = np.arange(len(data)) + np.repeat(2 * np.arange(len(lengths)) + 1, lengths)
    codes[inner] = _CODES[data]
    grams = np.stack([gram_ids(codes, n, BITS) for n in ORDERS])
    starts = np.flatnonzero((codes[1:] > 0) & (codes[:-1] == 0))
    return grams, starts, np.searchsorted(starts, padded)


def _span_means(grams: np.ndarray, starts: np.ndarray, first: np.ndarray, table: np.ndarray) -> tuple:
    """Mean n-gram score of the spans that begin at each word, their first and end bytes and
    n-gram counts."""
    score = np.concatenate(([0.0], np.cumsum(table[grams].sum(axis=0))))
    count = np.concatenate(([0], np.cumsum((grams < 1 << BITS).sum(axis=0))))
    stops = np.append(starts, grams.shape[1])
    text_of = np.repeat(np.arange(len(first) - 1), np.diff(first))
    end = stops[np.minimum(np.arange(len(starts)) + SPAN_WORDS, first[text_of + 1])]
    n = np.maximum(count[end] - count[starts], 1)
    return (score[end] - score[starts]) / n, end, n, text_of


@dataclass
class ToxicityModel:
    """One number per n-gram: its vector times the softmax weights. Averaging is linear, so
    the numbers can be averaged in place of the vectors."""

    table: np.ndarray
    bias: float

    @classmethod
    def fit(cls, texts: list[str], toxic: np.ndarray, dims: int = 8, epochs: int = 120, rate: float = 0.05,
            seed: int = 3) -> ToxicityModel:
        """Full-batch training with Adam; ``toxic`` holds 0 or 1 per text."""
        size, rng = 1 << BITS, np.random.default_rng(seed)
        params = [rng.normal(0, 0.1, (size, dims)).astype(np.float32), rng.normal(0, 1, dims).astype(np.float32),
                  np.zeros(1, np.float32)]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
        blocks = [_bags(data, offsets) for _, data, offsets in text_blocks(pa.array(texts, pa.large_string()))]
        bounds = np.cumsum([0, *[len(first) - 1 for _, _, first in blocks]])
        for step in range(1, epochs + 1 if len(set(toxic.tolist())) == 2 else 1):
            vectors, weights, bias = params
            table = np.append(vectors @ weights, np.float32(0))
            pull, pull_b = np.zeros(size, np.float32), 0.0
            for k, (grams, starts, first) in enumerate(blocks):
                means, end, n, text_of = _span_means(grams, starts, first, table)
                label = toxic[bounds[k]:bounds[k + 1]]
                n_texts = len(label)
                top = np.full(n_texts, -np.inf)
                np.maximum.at(top, text_of, means)
                share = np.exp(np.minimum(4.0, 0.1 * step) * (means - top[text_of]))
                share /= np.bincount(text_of, share, n_texts)[text_of]
                logit = np.bincount(text_of, share * means, n_texts) + bias[0]
                error = 1 / (1 + np.exp(-logit)) - label
                pull_b += error.sum()
                part = (error[text_of] * share / n).astype(np.float32)
                edges = np.bincount(starts, part, grams.shape[1] + 1) - np.bincount(end, part, grams.shape[1] + 1)
                at_byte = np.cumsum(edges)[:-1]
                for row in grams:
                    pull += np.bincount(row, at_byte, size + 1)[:size].astype(np.float32)
            pull /= len(toxic)
            slopes = [np.outer(pull, weights), vectors.T @ pull, np.array([pull_b / len(toxic)])]
            for p, g, (m, v) in zip(params, slopes, moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
        return cls(np.append(params[0] @ params[1], np.float32(0)), float(params[2][0]))

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability of being toxic of each whole text, by its most toxic span."""
        out = []
        for _, data, offsets in text_blocks(column):
            grams, starts, first = _bags(data, offsets)
            means, _, _, text_of = _span_means(grams, starts, first, self.table)
            top = np.full(len(offsets) - 1, -30.0)
            np.maximum.at(top, text_of, means)
            out.append(1 / (1 + np.exp(-np.clip(top + self.bias, -30, 30))))
        return np.concatenate(out) if out else np.zeros(0)


def fit_toxicity(documents: DataFrame, labels: DataFrame, per_class: int = 1000) -> ToxicityModel:
    """Fit on about ``per_class`` labelled documents of each class, none of them from the
    held-out fold. Null labels are ignored."""
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where(
        F.col("toxic").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = F.broadcast(balanced_sample(known, "toxic", per_class))
    rows = (documents.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("_id"))
            .select("doc_id", "text", "toxic").toArrow().sort_by("doc_id"))
    return ToxicityModel.fit([x or "" for x in rows.column("text").to_pylist()], rows.column("toxic").to_numpy().astype(float))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every whole text. Empty, blank and null texts have
    no span and score 0; rows that repeat an id are scored one by one."""
    return score_texts(documents, lambda column: [pa.array(model.score(column), pa.float64())], "score double")


def document_toxicity(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Scores of all documents, with the fold that the model never saw and a verdict."""
    scored = score_toxicity(documents, fit_toxicity(documents, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
