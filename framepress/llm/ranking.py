"""The best documents of a corpus for each search item, by shared words.

Words weigh more the fewer documents hold them, and count less the more often they
repeat and the longer the document is. All of it is whole-number arithmetic, so
scores are the same in any order of summing.

Documents and items are searched as two trees. A node holds, per word, the largest
share that any document below it can add to a score, or the most repeats in any item
below it. The product of two nodes bounds every score between them, so when it stays
below the weakest kept score of the node's items, all those pairs are left out at once.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framepress.llm.common import settled
from framepress.operators.ranking import global_row_number

# Digits, letters and every byte of other characters.
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
# So many items are searched together: their words are the width of the trees' nodes.
ITEMS_AT_ONCE = 1000
DOCS_AT_ONCE = 4096
ITEMS_PER_NODE = 8
DOCS_PER_NODE = 16
FANOUT = 8
LENGTH_PART = 25


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a text in UTF-8, only A-Z lower-cased."""
    return WORD.findall(text.lower()) if text else []


def word_vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n`` (words, repeats included) and the numbers and repeats of the words of ``vocabulary`` in each text."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            sizes, words, times = [], [], []
            for text in batch["text"]:
                found = words_of(text.as_py())
                held = Counter(i for w in found if (i := number(w)) is not None)
                sizes.append(len(found))
                words.append(list(held))
                times.append(list(held.values()))
            columns = [batch["doc_id"], pa.array(sizes, "int64"), pa.array(words, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "words", "times"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text"))
    return texts.mapInArrow(count, "doc_id long, n long, words array<int>, times array<int>")


@dataclass
class Corpus:
    """What scores need to know of all documents: how many have words, all their words, and each word's weight."""

    docs: int
    words: int
    weights: np.ndarray

    def shares(self, n: np.ndarray, words: np.ndarray, times: np.ndarray) -> np.ndarray:
        """What each word adds to a score, given the length ``n`` of its document."""
        length = 100 - LENGTH_PART + (LENGTH_PART * n * self.docs) // self.words
        return self.weights[words] * ((1_000_000_000 * times) // (1000 * times + 12 * length))


def corpus_facts(vectors: DataFrame, n_words: int) -> Corpus:
    total = vectors.where("n > 0").agg(F.count(F.lit(1)), F.sum("n")).first()
    holding = np.zeros(n_words, "i8")
    for word, docs in vectors.select(F.explode("words").alias("word")).groupBy("word").count().collect():
        holding[word] = docs
    weights = [math.floor(1000 * math.log((2 * total[0] + 2) / (2 * n + 1))) for n in holding.tolist()]
    return Corpus(total[0], total[1] or 1, np.array(weights, "i8"))


def largest(rows: np.ndarray, size: int) -> np.ndarray:
    """Coordinate maxima of every ``size`` rows."""
    return np.maximum.reduceat(rows, np.arange(0, len(rows), size), axis=0)


class ItemTree:
    """Items as rows of word repeats, similar ones side by side, with the maxima of every few above them."""

    def __init__(self, repeats: np.ndarray, weights: np.ndarray):
        self.order = np.argsort((repeats * weights).argmax(1), kind="stable")
        self.levels = [repeats[self.order].astype("f8")]
        while len(self.levels[-1]) > 1:
            self.levels.append(largest(self.levels[-1], ITEMS_PER_NODE))


class Search:
    """The best ``top`` documents of each item among the documents seen so far."""

    def __init__(self, items: ItemTree, corpus: Corpus, top: int):
        self.items, self.corpus, self.top = items, corpus, top
        n = len(items.order)
        self.best = [(np.zeros(0), np.zeros(0, "i8"))] * n
        self.weakest = np.zeros(n)

    def add(self, ids: np.ndarray, n: np.ndarray, counts: np.ndarray, words: np.ndarray, times: np.ndarray) -> None:
        """Search documents with ``counts`` of the listed ``words`` each."""
        doc = np.repeat(np.arange(len(ids)), counts)
        shares = self.corpus.shares(n[doc], words, times).astype("f8")
        # Documents whose weightiest word is the same lie together, so that nodes bound them tightly.
        lead = np.zeros(len(ids), "i8")
        up = np.argsort(shares, kind="stable")
        lead[doc[up]] = words[up]
        place = np.empty(len(ids), "i8")
        place[np.argsort(lead, kind="stable")] = np.arange(len(ids))
        order = np.argsort(place[doc], kind="stable")
        self.ids = np.empty_like(ids)
        self.ids[place] = ids
        self.doc, self.words, self.shares = place[doc][order], words[order], shares[order]
        self.starts = np.searchsorted(self.doc, np.arange(0, len(ids) + DOCS_PER_NODE, DOCS_PER_NODE))
        nodes = np.zeros((-(-len(ids) // DOCS_PER_NODE), len(self.corpus.weights)))
        np.maximum.at(nodes, (self.doc // DOCS_PER_NODE, self.words), self.shares)
        self.nodes = [nodes]
        while len(self.nodes[-1]) > 1:
            self.nodes.append(largest(self.nodes[-1], FANOUT))
        self._search(len(self.items.levels) - 1, 0, len(self.nodes) - 1, np.array([0]))

    def _search(self, height: int, item: int, level: int, nodes: np.ndarray) -> None:
        """Follow up pairs of an item node and document nodes that may hold a better score than the weakest kept one."""
        span = ITEMS_PER_NODE**height
        bounds = self.nodes[level][nodes] @ self.items.levels[height][item]
        possible = (bounds > 0) & (bounds >= self.weakest[item * span : (item + 1) * span].min())
        nodes, bounds = nodes[possible], bounds[possible]
        if not len(nodes):
            return
        if level:
            nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            nodes = nodes[nodes < len(self.nodes[level - 1])]
        if height:
            for child in range(item * ITEMS_PER_NODE, min((item + 1) * ITEMS_PER_NODE, len(self.items.levels[height - 1]))):
                self._search(height - 1, child, max(level - 1, 0), nodes)
        elif level:
            self._search(0, item, level - 1, nodes)
        else:
            self._score(item, nodes[np.argsort(-bounds, kind="stable")], np.sort(bounds)[::-1])

    def _score(self, item: int, nodes: np.ndarray, bounds: np.ndarray) -> None:
        """Score the documents of ``nodes``, the most promising first, as long as one may still be among the best."""
        at, step = 0, 4
        while at < len(nodes) and bounds[at] >= self.weakest[item]:
            taken = nodes[at : at + step]
            entries = np.concatenate([np.arange(self.starts[i], self.starts[i + 1]) for i in taken])
            docs, where = np.unique(self.doc[entries], return_inverse=True)
            scores = np.bincount(where, self.shares[entries] * self.items.levels[0][item, self.words[entries]])
            good = (scores > 0) & (scores >= self.weakest[item])
            kept_scores, kept_ids = self.best[item]
            scores, ids = np.concatenate([kept_scores, scores[good]]), np.concatenate([kept_ids, self.ids[docs[good]]])
            first = np.lexsort((ids, -scores))[: self.top]
            self.best[item] = scores[first], ids[first]
            if len(first) == self.top:
                self.weakest[item] = scores[first[-1]]
            at, step = at + step, step * 2


NO_ID = np.iinfo("i8").max


def _best_of_block(docs: DataFrame, items: list[tuple[int, bytes | None]], top: int) -> DataFrame:
    """``item`` (its number), ``doc_id`` and ``score`` of each task's best documents for some items."""
    counts = [Counter(words_of(text)) for _, text in items]
    vocabulary = {w: i for i, w in enumerate(sorted(set().union(*counts)))}
    repeats = np.zeros((len(items), max(1, len(vocabulary))), "i8")
    for row, count in zip(repeats, counts):
        row[[vocabulary[w] for w in count]] = list(count.values())
    vectors = settled(word_vectors(docs, vocabulary), "word-vectors")
    corpus = corpus_facts(vectors, repeats.shape[1])
    tree = ItemTree(repeats, corpus.weights)
    numbers = np.array([i for i, _ in items])[tree.order]
    shared = docs.sparkSession.sparkContext.broadcast((tree, corpus))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Search(*shared.value, top)
        for batch in batches:
            for at in range(0, batch.num_rows, DOCS_AT_ONCE):
                rows = batch.slice(at, DOCS_AT_ONCE)
                held = rows["words"]
                found.add(
                    rows["doc_id"].fill_null(NO_ID).to_numpy(), rows["n"].to_numpy(), held.value_lengths().to_numpy(),
                    held.flatten().to_numpy(), rows["times"].flatten().to_numpy().astype("i8"),
                )
        scores, ids = (np.concatenate([b[i] for b in found.best]).astype("i8") for i in (0, 1))
        columns = [np.repeat(numbers, [len(s) for s, _ in found.best]), pa.array(ids, mask=ids == NO_ID), scores]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["item", "doc_id", "score"])

    return vectors.where(F.size("words") > 0).mapInArrow(search, "item long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` best documents (``doc_id``, ``text``) of each item (``item_id``, ``text``): ``item_id``, ``rank``, ``doc_id``, ``score``.

    Words are runs of letters, digits and characters beyond ASCII. Only scores above 0
    count; equal ones are ranked by ascending ``doc_id``, null ids last. Null texts have
    no words. Every row is a document of its own, also where ids repeat, and every row of
    ``items`` is an item of its own with ranks from 1. Items are searched in blocks of
    ``ITEMS_AT_ONCE``, each against all documents. Other columns are ignored.
    """
    spark = docs.sparkSession
    numbered = settled(global_row_number(items.select("item_id", F.col("text").cast("string")), ["item_id", "text"], "item"), "items")
    found = None
    for first in range(1, numbered.count() + 1, ITEMS_AT_ONCE):
        block = numbered.where(F.col("item").between(first, first + ITEMS_AT_ONCE - 1)).select("item", F.col("text").cast("binary"))
        best = _best_of_block(docs, [(i, bytes(t) if t is not None else None) for i, t in block.collect()], top)
        found = best if found is None else found.unionByName(best)
    if found is None:
        found = spark.createDataFrame([], "item long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = settled(found, "best-documents").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(numbered, "item").select("item_id", "rank", "doc_id", "score")
