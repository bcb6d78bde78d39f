"""Alignment of the tokens that two tokenizers give the same text.

One tokenizer is byte-level BPE (a ``tokenizers`` JSON file), the other a ``sentencepiece``
model. Both cut the bytes of a text into tokens. ``align_documents`` joins tokens that overlap
into the smallest groups that both tokenizers begin and end at the same bytes;
``alignment_report`` also tells how usual each pair of tokens that end together is.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from qalake.llm.batches import for_texts
from qalake.session import RunFolder

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in byte-level vocabularies: visible Latin-1 characters
    for themselves, letters from U+0100 on for the other bytes in turn."""
    seen = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in set(seen)]
    return {chr(b): b for b in seen} | {chr(256 + i): b for i, b in enumerate(other)}


#: How byte-level BPE cuts a text before it merges bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: White space that is too long for the quick encoder's pattern.
LONG_GAP = re.compile(r"\s{5000}")


def quick_encoder(own: dict) -> Callable[[str], list[int]] | None:
    """The tokenizer of a JSON file in ``tiktoken``, which gives the same tokens in a fifth of the
    time. None if the file asks for more than merging in the order of the token numbers."""
    from tiktoken import Encoding

    before, model, letters = own["pre_tokenizer"] or {}, own["model"], byte_letters()
    merges = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model["merges"]]
    plain = (before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
             and not own["normalizer"] and not model.get("ignore_merges") and not model.get("dropout"))
    if not plain or [model["vocab"][m] for m in merges] != list(range(256, 256 + len(merges))):
        return None
    ranks = {bytes(letters[x] for x in token): i for token, i in model["vocab"].items() if i < 256 + len(merges)}
    return Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


class Tokenizers:
    """Both tokenizers, made from the content of their files, with the bytes of each token."""

    def __init__(self, byte_file: bytes, piece_file: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        own = json.loads(byte_file)
        self.byte_file, self.quick = byte_file, quick_encoder(own)
        self.b = SentencePieceProcessor(model_proto=piece_file)
        letters, vocabulary = byte_letters(), own["model"]["vocab"] | {x["content"]: x["id"] for x in own["added_tokens"]}
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(letters[x] for x in token) if all(x in letters for x in token) else token.encode()
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]

    @cached_property
    def a(self):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on each core
        own = Tokenizer.from_str(self.byte_file.decode())
        own.encode_special_tokens = True
        return own

    def encode(self, texts: list[str | None]) -> Iterator[tuple[list[int], list[int]]]:
        """The tokens of both for each text, behind a space. Texts that are null or empty, or
        that the tokens of one don't give back, have none."""
        full = [t or "" for t in texts]
        for text, b in zip(full, self.b.encode(full, num_threads=1), strict=True):
            quick = self.quick and not LONG_GAP.search(text)
            a = self.quick(f" {text}") if quick else self.a.encode(f" {text}", add_special_tokens=False).ids
            said = f" {text}".encode()
            same = text and b"".join([self.a_bytes[i] for i in a]) == said and b"".join([self.b_bytes[i] for i in b]) == said
            yield (a, b) if same else ([], [])


def coalesce(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the group that each token belongs to, by its size in bytes.

    All tokens are sorted by their start. A group takes in tokens as long as they overlap it,
    and a new one begins where a start reaches the largest end so far."""
    ends = np.concatenate((np.cumsum(a_sizes), np.cumsum(b_sizes)))
    starts = ends - np.concatenate((a_sizes, b_sizes))
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    group = np.empty(len(ends), np.int64)
    group[order] = np.concatenate(([0], np.cumsum(starts[order][1:] >= reach[:-1]))) if len(ends) else 0
    return group[:len(a_sizes)], group[len(a_sizes):]


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()), pa.array(values, pa.int32()))


def _flat(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column, and how many each row has."""
    return column.flatten().to_numpy(zero_copy_only=False), column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)


def align_documents(documents: DataFrame, byte_file: str | None = None, piece_file: str | None = None) -> DataFrame:
    """Tokens and groups of every whole text.

    Returns ``doc_id``; ``a_ids`` and ``b_ids``, the tokens of the byte-level and of the piece
    tokenizer; and ``a_sizes`` and ``b_sizes``, how many of them each group has. The lists are
    empty for texts that are null or empty, or that a tokenizer doesn't keep byte for byte.
    Further columns are ignored, repeated rows stay. The files default to those in the folder
    ``TOKENIZER_DIR``; only the Spark driver reads them."""
    folder = Path(os.environ.get("TOKENIZER_DIR", "."))
    files = Path(byte_file or folder / BYTE_FILE).read_bytes(), Path(piece_file or folder / PIECE_FILE).read_bytes()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Tokenizers(*files)
        a_len, b_len = (np.fromiter(map(len, x), np.int64) for x in (own.a_bytes, own.b_bytes))
        for batch in batches:
            ids = list(own.encode(batch.column("text").to_pylist()))
            a, b = (np.fromiter(chain.from_iterable(row[k] for row in ids), np.int64) for k in (0, 1))
            n_a, n_b = (np.fromiter((len(row[k]) for row in ids), np.int64) for k in (0, 1))
            # Texts follow each other, so that a group never reaches into the next text.
            a_group, b_group = coalesce(a_len[a], b_len[b])
            groups = np.searchsorted(np.cumsum(n_a), np.flatnonzero(np.diff(a_group, prepend=-1)), "right")
            per_text = np.bincount(groups, minlength=len(ids))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), _lists(a, n_a), _lists(b, n_b),
                 _lists(np.bincount(a_group), per_text), _lists(np.bincount(b_group), per_text)],
                ["doc_id", "a_ids", "b_ids", "a_sizes", "b_sizes"])

    lists = "a_ids array<int>, b_ids array<int>, a_sizes array<int>, b_sizes array<int>"
    return for_texts(documents).select("doc_id", "text").mapInArrow(align, _with_id(documents, lists))


def _with_id(documents: DataFrame, columns: str) -> StructType:
    return StructType([documents.schema["doc_id"], *StructType.fromDDL(columns)])


@lru_cache
def _digits(numbers: int) -> np.ndarray:
    """The decimal digits of each number below ``numbers``, with zeros behind them."""
    return np.array([str(i) for i in range(numbers)], "S").view(np.uint8).reshape(numbers, -1)


def _written(a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Groups as text, such as ``5,6|7;8|9,10;``, and where the text of each group ends."""
    digits = _digits(1 << int(max(a.max(), b.max())).bit_length())
    width = digits.shape[1]
    tokens, sizes = np.empty(len(a) + len(b), np.int64), np.stack((a_sizes, b_sizes), 1).ravel()
    ends = np.cumsum(sizes)
    of_b = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)
    tokens[~of_b], tokens[of_b] = a, b
    letters = np.full((len(tokens), width + 1), ord(","), np.uint8)
    letters[:, :width] = digits[tokens]
    letters[ends[0::2] - 1, width], letters[ends[1::2] - 1, width] = ord("|"), ord(";")
    used = letters > 0
    return letters[used], np.cumsum(used.sum(1))[ends[1::2] - 1]


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts and digest of each document's groups, and its different links with their number."""
    for batch in batches:
        (a, n_a), (b, n_b), (a_sizes, n_groups), (b_sizes, _) = (_flat(batch.column(c)) for c in ("a_ids", "b_ids", "a_sizes", "b_sizes"))
        hashes, last = [""] * len(n_a), np.cumsum(n_groups)
        links, times, row = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        if len(a):
            text, ends = _written(a, b, a_sizes, b_sizes)
            for i in np.flatnonzero(n_groups):
                start = ends[last[i] - n_groups[i] - 1] if last[i] > n_groups[i] else 0
                hashes[i] = hashlib.sha256(text[start:ends[last[i] - 1] - 1]).hexdigest()
            # Both tokenizers cover the whole text, so tokens end together just where a group ends.
            pair = (a[np.cumsum(a_sizes) - 1].astype(np.int64) << 32) + b[np.cumsum(b_sizes) - 1]
            row = np.repeat(np.arange(len(n_a)), n_groups)
            order = np.lexsort((pair, row))
            first = np.flatnonzero(np.diff(pair[order], prepend=-1) | np.diff(row[order], prepend=-1))
            links, row, times = pair[order][first], row[order][first], np.diff(first, append=len(order))
        per_text = np.bincount(row, minlength=len(n_a))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *[pa.array(x) for x in (n_a, n_b, n_groups, hashes)],
             _lists(links >> 32, per_text), _lists(links & 0xFFFFFFFF, per_text), _lists(times, per_text)],
            ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "a", "b", "times"])


def count_links(summaries: DataFrame) -> DataFrame:
    """How many links hold each pair of tokens, over all documents: ``a``, ``b``, ``n``.

    Each task adds up its own documents first. Where two tokens end together, one ends with the
    other's bytes. So there are no more pairs than the tokens of both vocabularies have bytes,
    however many documents there are (some 600,000 for vocabularies of 50,000 and 32,000)."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, sums, waiting = np.zeros(0, np.int64), np.zeros(0, np.int64), []

        def settle() -> None:
            nonlocal pairs, sums
            pairs, at = np.unique(np.concatenate([pairs, *[p for p, _ in waiting]]), return_inverse=True)
            sums = np.bincount(at, np.concatenate([sums, *[n for _, n in waiting]]), len(pairs)).astype(np.int64)
            waiting.clear()

        for batch in batches:
            a, b, times = (_flat(batch.column(c))[0].astype(np.int64) for c in ("a", "b", "times"))
            waiting.append(((a << 32) + b, times))
            if sum(len(p) for p, _ in waiting) > max(1_000_000, len(pairs)):
                settle()
        settle()
        for i in range(0, len(pairs), 10_000):
            part = pairs[i:i + 10_000]
            yield pa.RecordBatch.from_arrays([pa.array(part >> 32, pa.int32()), pa.array(part & 0xFFFFFFFF, pa.int32()), pa.array(sums[i:i + 10_000])], ["a", "b", "n"])

    found = summaries.select("a", "b", "times").mapInArrow(add, "a int, b int, n bigint")
    return found.groupBy("a", "b").agg(F.sum("n").alias("n"))


def alignment_report(documents: DataFrame, byte_file: str | None = None, piece_file: str | None = None) -> DataFrame:
    """Per document, how its tokens align and how usual its links are in all documents.

    A link is a pair of tokens, one of each tokenizer, that end at the same byte. Returns
    ``doc_id``; ``n_a``, ``n_b``, ``n_groups`` and ``n_links``; ``n_best``, the links whose pair is
    the most frequent one of its piece token (ties included); ``count_sum``, the frequencies of
    its links added up; and ``groups_sha256``, the digest of its groups, written as
    ``5,6|7;8|9,10``. Documents without tokens have zeros and an empty digest.

    Texts are tokenized once; the links of each document are stored between the two steps."""
    aligned = align_documents(documents, byte_file, piece_file)
    columns = "n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, a array<int>, b array<int>, times array<int>"
    kept = RunFolder(documents.sparkSession, "alignment").keep(aligned.mapInArrow(_summaries, _with_id(documents, columns)), "links")
    counts = count_links(kept).toArrow()  # bounded by the vocabularies
    a, b, n = (counts.column(c).to_numpy().astype(np.int64) for c in ("a", "b", "n"))
    order = np.argsort((a << 32) + b)
    a, b, n = a[order], b[order], n[order]
    highest = np.zeros(max(b, default=0) + 1, np.int64)
    np.maximum.at(highest, b, n)
    pairs, best = (a << 32) + b, n == highest[b]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (x, each), (y, _), (times, _) = (_flat(batch.column(c)) for c in ("a", "b", "times"))
            at = np.searchsorted(pairs, (x.astype(np.int64) << 32) + y)
            row, times = np.repeat(np.arange(len(each)), each), times.astype(np.int64)
            sums = [np.zeros(len(each), np.int64) for _ in range(3)]
            for total, value in zip(sums, (times, times * best[at], times * n[at]), strict=True):
                np.add.at(total, row, value)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in ("doc_id", "n_a", "n_b", "n_groups")], *map(pa.array, sums), batch.column("groups_sha256")],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    numbers = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"
    return kept.mapInArrow(rate, _with_id(documents, numbers))
