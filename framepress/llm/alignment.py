"""Tokens of two tokenizers aligned by the bytes they cover, and counted over a corpus.

One tokenizer is a byte-level definition of the ``tokenizers`` library (A), the other
a ``sentencepiece`` model (B), which puts a space before each text; A gets that
space too, so both cover the same bytes. Where tokens of both end at the same byte,
the text is cut into groups. Tokens that share a group are linked.

The libraries report where tokens lie: A in characters, B in bytes. These spans are
coarse, as several tokens may share one character. There the tokens' own bytes tell
where each one ends.

Neither tokenizer joins a word to the white space after it. A text is therefore
aligned piece by piece, and a piece that comes again is only looked up.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framepress.llm.common import settled

# Texts are cut before a space or line feed that other characters stand on both sides of.
PIECE = re.compile(r"\s*\S+(?:[^\S \n]\s*\S*)*(?:\s+\Z)?|\s+")
# A piece of B that would reach over such a cut.
REACHES_OVER = re.compile(r"[^▁]▁|\n")
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
REMEMBERED = 200_000
LONGEST_REMEMBERED = 64
SLICE_ROWS = 500
# Counted pairs (16 bytes each) up to this number are sent to every task; more are joined by a shuffle.
BROADCAST_PAIRS = 1_000_000

ALIGNED = "_row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links array<struct<a:int,b:int,times:int>>"


def byte_level_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones for themselves, others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def refined(coarse: np.ndarray, exact: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where tokens end: at ``coarse`` if ``exact``, else as many bytes after the last exact end as the tokens since then hold."""
    total = np.cumsum(sizes)
    last = np.maximum.accumulate(np.where(exact, np.arange(len(exact)), -1))
    return np.where(last < 0, total, coarse[last] + total - total[last])


class Aligner:
    """Aligns the pieces of texts; ``definition`` is A's file content, ``model`` that of B."""

    def __init__(self, definition: str, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(definition)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        values = byte_level_values()
        entries = {i: bytes(values[c] for c in t) for t, i in self.a.get_vocab(with_added_tokens=False).items() if set(t) <= values.keys()}
        self.a_bytes = [entries.get(i, b"") for i in range(max(entries, default=0) + 1)]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(m[1], 16)]) if (m := BYTE_PIECE.fullmatch(p)) else p.replace("▁", " ").encode() for p in pieces]
        self.a_sizes, self.b_sizes = (np.array([len(e) for e in entries]) for entries in (self.a_bytes, self.b_bytes))
        self.b_exact = np.array([not BYTE_PIECE.fullmatch(p) for p in pieces])
        self.cuts = not any(REACHES_OVER.search(p) for p in pieces)
        # An id with what may stand behind it.
        self.labels = [f"{i}{mark}" for mark in ",|;" for i in range(max(len(self.a_bytes), len(pieces)))]
        self.known: dict[str, tuple[bytes, str, bytes] | None] = {}

    def _a_tokens(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """A's ids for ``text`` and the byte where each one ends."""
        encoded = self.a.encode(text, add_special_tokens=False)
        ids, spans = np.array(encoded.ids, "i8"), np.array(encoded.offsets, "i8").reshape(-1, 2)
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
        before = np.concatenate([[0], np.cumsum(1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF))])
        alone = np.append(spans[1:, 0] >= spans[:-1, 1], True)[: len(ids)]
        return ids, refined(before[spans[:, 1]], alone, self.a_sizes[ids])

    def _b_tokens(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """B's ids for ``text`` and the byte where each one ends. B adds a space of its own, which is cut off where the text has none."""
        own = text.startswith(" ")
        spans = self.b.encode(text[1:] if own else text, return_type="proto").pieces
        ids = np.array([p.id for p in spans], "i8")
        ends = refined(np.array([p.end for p in spans], "i8") + 1, self.b_exact[ids], self.b_sizes[ids])
        return (ids, ends) if own else (ids[1:], ends[1:] - 1)

    def align(self, pieces: list[str]) -> list[tuple[bytes, str, bytes] | None]:
        """For each piece its numbers of tokens and groups, the groups as text, and linked id pairs; None if the tokens do not cover it.

        The pieces are encoded as one text, so only the last one may end with white space.
        """
        text = "".join(pieces)
        (a, a_ends), (b, b_ends) = self._a_tokens(text), self._b_tokens(text)
        covered = text.encode()
        if any(b"".join([entries[i] for i in ids.tolist()]) != covered for entries, ids in ((self.a_bytes, a), (self.b_bytes, b))):
            half = len(pieces) // 2
            return self.align(pieces[:half]) + self.align(pieces[half:]) if half else [None]
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
        # Every token of A with every token of B in its group.
        in_b = np.bincount(b_group, minlength=len(cuts))
        times = in_b[a_group]
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        pairs = np.repeat(a, times) << 32 | b[np.repeat((np.cumsum(in_b) - in_b)[a_group], times) + nth]
        # All ids in the order of the groups' text; the last of each side has another mark behind it.
        side = np.concatenate([a_group * 2, b_group * 2 + 1])
        order = np.argsort(side, kind="stable")
        side = side[order]
        mark = np.where(np.append(side[1:] != side[:-1], True), 1 + side % 2, 0)
        labels = [self.labels[i] for i in (np.concatenate([a, b])[order] + mark * (len(self.labels) // 3)).tolist()]
        ends = np.cumsum([len(p.encode()) for p in pieces])
        upto = np.stack([np.searchsorted(x, ends, side="right") for x in (a_ends, b_ends, cuts)], 1)
        sizes = np.diff(upto, axis=0, prepend=0).astype("<u4")
        linked = np.concatenate([[0], np.cumsum(times)])[upto[:, 0]].tolist()
        tokens = (upto[:, 0] + upto[:, 1]).tolist()
        return [
            (size.tobytes(), "".join(labels[i:j]), pairs[k:m].tobytes())
            for size, i, j, k, m in zip(sizes, [0, *tokens], tokens, [0, *linked], linked)
        ]

    def documents(self, texts: list[str | None]) -> list[tuple[np.ndarray, str, np.ndarray]]:
        """Per whole text its numbers of tokens and groups, the checksum of all groups, and the linked pairs (A's id in the upper half)."""
        pieces = [(PIECE.findall(" " + t) if self.cuts else [" " + t]) if t else [] for t in texts]
        new = {p for found in pieces for p in found if p not in self.known}
        alone = [p for p in new if p[-1].isspace() or not self.cuts]
        joined = list(new.difference(alone))
        here = dict(zip(joined, self.align(joined))) if joined else {}
        here.update((p, self.align([p])[0]) for p in alone)
        if len(self.known) < REMEMBERED:
            self.known.update((p, part) for p, part in here.items() if len(p) <= LONGEST_REMEMBERED)
        return [self._joined([here[p] if p in here else self.known[p] for p in found]) for found in pieces]

    def _joined(self, parts: list[tuple[bytes, str, bytes] | None]) -> tuple[np.ndarray, str, np.ndarray]:
        if not parts or None in parts:
            return np.zeros(3, "i8"), "", np.zeros(0, "u8")
        sizes, groups, pairs = zip(*parts)
        digest = hashlib.sha256("".join(groups)[:-1].encode()).hexdigest()
        return np.frombuffer(b"".join(sizes), "<u4").reshape(-1, 3).sum(0), digest, np.frombuffer(b"".join(pairs), "<u8")


@functools.lru_cache(maxsize=1)
def aligner(definition: str, model: bytes) -> Aligner:
    """One aligner per Python worker and pair of tokenizers."""
    return Aligner(definition, model)


def aligned_documents(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """Per row of ``docs`` its numbers of tokens, groups and links, the checksum of its groups, and each distinct link with its repeats."""
    files = docs.sparkSession.sparkContext.broadcast((definition, model))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = aligner(*files.value).documents
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                rows = batch.slice(at, SLICE_ROWS)
                found = documents(rows["text"].to_pylist())
                distinct = [np.unique(pairs, return_counts=True) for _, _, pairs in found]
                pairs = np.concatenate([p for p, _ in distinct])
                fields = [(pairs >> np.uint64(32)).astype("i4"), pairs.astype("u4").astype("i4"), np.concatenate([n for _, n in distinct]).astype("i4")]
                links = pa.StructArray.from_arrays([pa.array(f) for f in fields], names=["a", "b", "times"])
                ends = np.cumsum([0, *(len(p) for p, _ in distinct)], dtype="i4")
                sizes = np.array([s for s, _, _ in found], "i8")
                columns = [rows["_row"], rows["doc_id"], *(pa.array(sizes[:, i]) for i in range(3)), pa.array([len(p) for _, _, p in found], "i8")]
                columns += [pa.array([d for _, d, _ in found], "string"), pa.ListArray.from_arrays(pa.array(ends), links)]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["_row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"]
    numbered = docs.select(F.monotonically_increasing_id().alias("_row"), F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return numbered.mapInArrow(align, ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``a``, ``b``, ``n`` (documents that hold the pair linked) and ``best`` (no pair of the same ``a`` is in more) of every linked pair."""
    counts = settled(aligned.select(F.inline("links")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")), "linked-pairs")
    most = counts.groupBy("a").agg(F.max("n").alias("most"))
    return counts.join(most, "a").select("a", "b", "n", (F.col("n") == F.col("most")).alias("best"))


def align_tokens(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """Alignment of every whole text of ``docs`` (``doc_id``, ``text``) and how common its links are in the corpus.

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count tokens, groups and linked
    token pairs, repeats included. ``n_best`` counts the links whose id pair is in as
    many documents as any pair with that id of A, and ``count_sum`` adds up, over all
    links, the number of documents that hold the pair. ``groups_sha256`` is the
    checksum of all groups in order, written like ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and texts that a tokenizer changes, have zeros and an empty
    checksum. Rows that repeat an id, or have none, count as documents of their own.
    Other columns are ignored.
    """
    aligned = settled(aligned_documents(docs, definition, model), "aligned-documents")
    counts = settled(pair_counts(aligned), "pair-counts")
    links = aligned.select("_row", F.inline("links"))
    links = links.join(F.broadcast(counts) if counts.count() <= BROADCAST_PAIRS else counts, ["a", "b"])
    sums = links.groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum")
    )
    known = lambda name: F.coalesce(F.col(name), F.lit(0).cast("long")).alias(name)
    return aligned.join(sums, "_row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", known("n_best"), known("count_sum"), "groups_sha256"
    )
