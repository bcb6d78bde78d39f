"""Language identification with error-correcting output codes.

Every language has a codeword. For each bit, one logistic classifier over hashed character
trigrams tells which side of the code a text stands on. Decoding sums, for each language,
the logistic losses of its bits against the classifiers' margins, weighted by how reliable
each classifier was in training, and picks the smallest. A runner-up that is nearly as good
marks the text as ambiguous.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalake.llm.batches import for_texts
from qalake.llm.chargrams import byte_codes, gram_ids
from qalake.llm.tokens import text_blocks
from qalake.llm.training import balanced_sample, held_out, score_texts

#: The answer for texts without any letter.
UNKNOWN = "und"
BITS = 12
_LETTERS = bytes([*range(65, 91), *range(97, 123)])
_CODES = byte_codes(_LETTERS)


def codewords(n: int, seed: int = 5) -> np.ndarray:
    """Codewords of ``n`` languages as rows of +1 and -1.

    Up to seven languages use every way to split them in two; more use the random code,
    of 50 drawn, whose two closest words differ most."""
    if n <= 7:
        splits = [(1, *rest) for rest in itertools.product((1, -1), repeat=max(n - 1, 0))]
        splits = [s for s in splits if -1 in s]
        return np.array(splits, float).T if splits else np.zeros((n, 0))
    rng = np.random.default_rng(seed)
    length = int(np.ceil(12 * np.log2(n)))
    drawn = [rng.choice([-1.0, 1.0], (n, length)) for _ in range(50)]
    return max(drawn, key=lambda code: -np.max(code @ code.T - 2 * length * np.eye(n)))


def gram_profiles(column: pa.Array):
    """The trigram profile of each text: square roots of frequencies, or None for a text
    without letters."""
    size = 1 << BITS
    for at, data, offsets in text_blocks(column):
        codes = _CODES[data]
        grams = gram_ids(codes, 3, BITS)
        for i in range(len(offsets) - 1):
            start, end = offsets[i], offsets[i + 1]
            if not codes[start:end].any() or not data[start:end].max() < 128 and not _has_letter(column[at + i]):
                yield None
                continue
            counts = np.bincount(grams[start:max(start, end - 2)], minlength=size + 1)[:size]
            yield np.sqrt(counts / max(1, counts.sum()), dtype=np.float32)


def _has_letter(text: pa.Scalar) -> bool:
    return any(c.isalpha() for c in text.as_py() or "")


@dataclass
class LanguageModel:
    """Languages, their codewords, and one weight vector, bias and reliability per bit."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray

    @classmethod
    def fit(cls, profiles: np.ndarray, labels: list[str], epochs: int = 300, rate: float = 20.0) -> LanguageModel:
        """Logistic regression for all bits at once, by gradient descent with momentum."""
        languages = sorted(set(labels))
        code = codewords(len(languages))
        side = (code[[languages.index(x) for x in labels]] if labels else np.zeros((0, code.shape[1]))).astype(np.float32)
        weights = np.zeros((profiles.shape[1], code.shape[1]), np.float32)
        bias = np.zeros(code.shape[1], np.float32)
        speed, speed_b = np.zeros_like(weights), np.zeros_like(bias)
        for _ in range(epochs if code.shape[1] else 0):
            pull = side / (1 + np.exp(np.clip(side * (profiles @ weights + bias), -50, 50))) / len(labels)
            speed = 0.9 * speed + rate * (profiles.T @ pull - 1e-6 * weights)
            speed_b = 0.9 * speed_b + np.float32(rate * 0.05) * pull.sum(axis=0)
            weights, bias = weights + speed, bias + speed_b
        right = (side * (profiles @ weights + bias) > 0).mean(axis=0) if labels else bias
        return cls(languages, code, weights, bias, np.maximum(2 * right - 1, 1e-3))

    def decode(self, profile: np.ndarray) -> tuple[str, float, bool]:
        """Language, its share of the evidence, and whether the runner-up is nearly as good."""
        margins = profile @ self.weights + self.bias
        losses = (np.logaddexp(0, -self.code * margins) * self.trust).sum(axis=1)
        shares = np.exp(losses.min() - losses)
        shares /= shares.sum()
        best = int(np.argmax(shares))
        second = np.partition(shares, -2)[-2] if len(shares) > 1 else 0.0
        return self.languages[best], float(shares[best]), bool(second > 0.8 * shares[best])


def fit_languages(documents: DataFrame, per_language: int = 400) -> LanguageModel:
    """Fit on about ``per_language`` documents of each non-null ``lang``; documents of the
    held-out fold are never used. Only trigram profiles reach the Spark driver."""
    known = for_texts(documents).where(F.col("lang").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = F.broadcast(balanced_sample(known, "lang", per_language))
    texts = documents.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("_id")).select("lang", "text")

    def profiles(batches):
        for batch in batches:
            found = [(lang, p.tobytes()) for lang, p in
                     zip(batch.column("lang").to_pylist(), gram_profiles(batch.column("text")), strict=True)
                     if p is not None]
            yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in found], pa.string()),
                                              pa.array([p for _, p in found], pa.binary())], ["lang", "profile"])

    sample = (texts.mapInArrow(profiles, "lang string, profile binary").toArrow()
              .sort_by([("lang", "ascending"), ("profile", "ascending")]))
    packed = b"".join(sample.column("profile").to_pylist())
    return LanguageModel.fit(np.frombuffer(packed, np.float32).reshape(-1, 1 << BITS), sample.column("lang").to_pylist())


def _predict(model: LanguageModel, column: pa.Array) -> list[tuple[str, float, bool]]:
    return [(UNKNOWN, 0.0, False) if p is None or not model.languages else model.decode(p) for p in gram_profiles(column)]


def identify(documents: DataFrame, model: LanguageModel | None = None) -> DataFrame:
    """The language of every whole text: ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and
    ``ambiguous``. Null texts and texts without a letter give ``und`` with score 0, as does
    every text if no language could be learned. Only ``doc_id`` and ``text`` are read for a
    prediction; rows that repeat an id are judged one by one."""
    model = model or fit_languages(documents)

    def score(column):
        found = _predict(model, column)
        langs, scores, ties = zip(*found, strict=True) if found else ((), (), ())
        return pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(ties, pa.bool_())

    return score_texts(documents, score, "lang_pred string, score double, ambiguous boolean")


def keep_known(documents: DataFrame) -> DataFrame:
    """The rows, with all their columns, whose language can be told. If no language could be
    learned, because none is labelled, all rows stay."""
    model = fit_languages(documents)

    @F.arrow_udf("boolean")
    def known(text: pa.Array) -> pa.Array:
        return pa.array([lang != UNKNOWN for lang, _, _ in _predict(model, text)], pa.bool_())

    return documents.where(known("text")) if model.languages else documents


def document_languages(documents: DataFrame) -> DataFrame:
    """Predicted language of all documents, with the fold that the model never saw."""
    return identify(documents).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "ambiguous")
