"""Document fingerprints: bottom-k sketches of hashed five-word shingles.

A fingerprint holds the ``k`` smallest shingle hashes of a text, written as base64 text.
Fingerprints of parts merge into the fingerprint of the whole. They estimate resemblance,
containment and the number of distinct shingles without the texts.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalake.llm.batches import for_texts
from qalake.llm.tokens import shingle_hashes, text_words

#: Hashes kept. The standard error of a likeness is at most 0.5 / sqrt(K).
K = 128


def _pack(hashes: np.ndarray) -> str:
    return base64.b64encode(hashes.astype("<u8").tobytes()).decode()


def unpack(fingerprint: str) -> np.ndarray:
    """The sorted hashes of a fingerprint."""
    return np.frombuffer(base64.b64decode(fingerprint), "<u8")


def fingerprints(column: pa.Array, k: int = K) -> list[str]:
    """One fingerprint per text. Texts without words, and nulls, give the empty one; a text
    of fewer than five words counts as one shingle."""
    return [_pack(np.unique(shingle_hashes(words, 5))[:k]) for words in text_words(column)]


def merge(prints: list[str], k: int = K) -> str:
    """The fingerprint of all the shingles behind several fingerprints."""
    return _pack(np.unique(np.concatenate([np.zeros(0, "<u8"), *map(unpack, prints)]))[:k])


def distinct_shingles(fingerprint: str, k: int = K) -> float:
    """Estimated number of distinct shingles; exact below ``k``."""
    hashes = unpack(fingerprint)
    return float(len(hashes)) if len(hashes) < k else (k - 1) / (float(hashes[k - 1]) / 2.0 ** 64)


def resemblance(a: str, b: str, k: int = K) -> float:
    """Estimated share of common shingles among all of both; two empty texts are alike."""
    if a == b:
        return 1.0
    x, y = unpack(a), unpack(b)
    union = np.unique(np.concatenate((x, y)))[:k]
    return float(np.isin(union, np.intersect1d(x, y, True), True).sum() / len(union))


def containment(a: str, b: str, k: int = K) -> float:
    """Estimated share of the shingles of ``a`` that ``b`` has too; 1 for an empty ``a``."""
    if not a:
        return 1.0
    both = resemblance(a, b, k) * distinct_shingles(merge([a, b], k), k)
    return min(1.0, both / distinct_shingles(a, k))


def merge_fingerprints(parts: DataFrame, key: str, salts: int = 32) -> DataFrame:
    """One merged fingerprint per key. ``parts`` has ``key`` and ``fingerprint``.

    Parts are merged in ``salts`` groups first, so that a key with most of the rows is not
    gathered in one task."""
    def combine(table: pa.Table) -> pa.Table:
        row = merge([x for x in table.column("fingerprint").to_pylist() if x])
        return table.slice(0, 1).select([key]).append_column("fingerprint", pa.array([row], pa.string()))

    schema = f"{key} {parts.schema[key].dataType.simpleString()}, fingerprint string"
    dealt = parts.select(key, "fingerprint", F.pmod(F.xxhash64("fingerprint"), F.lit(salts)).alias("_salt"))
    return dealt.groupBy(key, "_salt").applyInArrow(combine, schema).groupBy(key).applyInArrow(combine, schema)


def with_next_document(documents: DataFrame, slots: int | None = None) -> DataFrame:
    """Deal documents into runs of descending ``doc_id``, so that each row but the last of a
    run is followed by the next document.

    Returns ``slot``, ``tail``, ``doc_id`` and ``text``, sorted within partitions. The first
    row of a run is also the ``tail`` of the run before it, the very first the tail of the
    last run. Each text is shuffled once. The runs hold about equally many rows."""
    spark = documents.sparkSession
    slots = slots or 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = documents.select("doc_id").where(F.col("doc_id").isNotNull())
    heads = ids.agg(F.percentile_approx("doc_id", [i / slots for i in range(1, slots + 1)], 20 * slots),
                    F.max("doc_id")).collect()[0]
    bounds = np.array(sorted({*(heads[0] or []), *([] if heads[1] is None else [heads[1]])}), np.int64)
    last = len(bounds) - 1

    @F.pandas_udf("array<int>")
    def runs(doc_id):
        ids = doc_id.to_numpy(np.int64)
        at = np.searchsorted(bounds, ids)
        head = bounds[at] == ids
        return doc_id.__class__([[k, -1 - (k + 1 if k < last else 0)] if h else [k] for k, h in zip(at.tolist(), head, strict=True)])

    rows = (for_texts(documents).select("doc_id", "text").where(F.col("doc_id").isNotNull())
            .select("doc_id", "text", F.explode(runs("doc_id")).alias("slot")))
    rows = rows.select(F.when(F.col("slot") < 0, -1 - F.col("slot")).otherwise(F.col("slot")).alias("slot"),
                       (F.col("slot") < 0).alias("tail"), "doc_id", "text")
    return (rows.repartition(slots, "slot")
            .sortWithinPartitions("slot", "tail", F.col("doc_id").desc()))


def _edited(text: str, following: str) -> str:
    n = len(text) // 3
    return text[:len(text) - n] + following[:n]


def edit_likeness(documents: DataFrame) -> DataFrame:
    """Compare each document's fingerprint with that of an edited copy and of its neighbour.

    The edit replaces the last third of the characters by the beginning of the next
    document, in descending ``doc_id`` (after the last comes the first). Returns ``doc_id``,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited``
    and ``near_next``. A null text counts as empty. Rows with a null id have no place in the
    order and are left out; ids are expected to be unique."""
    schema = ("doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    names = [c.split()[0] for c in schema.split(", ")]

    def compare(batches):
        held = None
        for batch in batches:
            texts = [x or "" for x in batch.column("text").to_pylist()]
            rows = list(zip(batch.column("doc_id").to_pylist(), batch.column("tail").to_pylist(), texts,
                            fingerprints(batch.column("text")), strict=True))
            rows = [held, *rows] if held else rows
            held = rows[-1] if rows else None
            pairs = [(a, b, _edited(a[2], b[2])) for a, b in zip(rows, rows[1:], strict=False) if not a[1]]
            changed = fingerprints(pa.array([e for _, _, e in pairs], pa.large_string()))
            out = [(a[0], len(a[2]), hashlib.sha256(e.encode()).hexdigest(), a[3], f, resemblance(a[3], f), resemblance(a[3], b[3]))
                   for (a, b, e), f in zip(pairs, changed, strict=True)]
            columns = zip(*out, strict=True) if out else [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return with_next_document(documents).mapInArrow(compare, schema)
