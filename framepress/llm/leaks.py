"""Finding benchmark items in a corpus, also where a passage was slightly edited.

An item may differ from a passage by up to ``errors`` of its length in single
character edits. Split into one piece more than it may have edits, at least one
piece must then occur unchanged. All pieces are looked up in one scan of a text
(Aho-Corasick).

Short pieces also occur by chance. Pieces are therefore joined in pairs, these in
fours and so on: where an item matches, some piece is unchanged and every group
around it has fewer edits than pieces (else the edits would add up to more than the
item may have). A hit is followed up group by group and dropped at the first one
that fails, so few are left where the whole item is compared with the text, by
Myers' bit-parallel edit distance.
"""

from __future__ import annotations

import functools
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def plain(text: str | None) -> str:
    """Lower-cased text with single spaces."""
    return " ".join((text or "").lower().split())


def best_match(item: str, text: str) -> tuple[int, int]:
    """Least edit distance between ``item`` and any part of ``text``, and where that part ends (Myers 1999).

    Bit ``i`` of ``up`` and ``down`` says that the distance rises or falls by one
    from the item's first ``i`` characters to its first ``i + 1``.
    """
    places: dict[str, int] = defaultdict(int)
    for i, c in enumerate(item):
        places[c] |= 1 << i
    top, full = 1 << (len(item) - 1), (1 << len(item)) - 1
    up, down, distance = full, 0, len(item)
    best = (distance, 0)
    for end, c in enumerate(text, 1):
        same = places.get(c, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        rises, falls = down | (full & ~(diagonal | up)), up & diagonal
        distance += bool(rises & top) - bool(falls & top)
        if distance < best[0]:
            best = (distance, end)
        rises, falls = (rises << 1) & full, (falls << 1) & full
        up, down = falls | (full & ~(diagonal | rises)), rises & diagonal
    return best


class LeakFinder:
    """Looks for ``items`` (id, text) in texts."""

    def __init__(self, items: tuple[tuple[int, str], ...], errors: float):
        self.items, self.pieces = [], ahocorasick.Automaton()
        where: dict[str, list[tuple]] = defaultdict(list)
        for item_id, text in items:
            item = plain(text)
            if not item:
                continue
            budget = int(errors * len(item))
            cuts = [len(item) * i // (budget + 1) for i in range(budget + 2)]
            for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                beside = item[cuts[i ^ 1] : cuts[(i ^ 1) + 1]] if i ^ 1 <= budget else ""
                half = len(beside) // 2
                where[item[a:b]].append((len(self.items), i, a, i % 2 == 0, beside[:half], beside[half:]))
            self.items.append((item_id, item, budget, cuts))
        for piece, places in where.items():
            self.pieces.add_word(piece, (len(piece), places))
        self.pieces.make_automaton()

    def _groups_match(self, text: str, item: int, piece: int, start: int) -> bool:
        """Whether the groups of four and more pieces around a piece, but for the whole item, are near ``start`` with fewer edits than pieces."""
        _, pattern, budget, cuts = self.items[item]
        size = 4
        while size <= budget:
            first = piece - piece % size
            last = min(first + size, budget + 1)
            edits = last - first - 1
            low, high = start + cuts[first] - edits, start + cuts[last] + edits
            if best_match(pattern[cuts[first] : cuts[last]], text[max(0, low) : max(0, high)])[0] > edits:
                return False
            size *= 2
        return True

    def find(self, text: str | None) -> Iterator[tuple[int, int, int, int]]:
        """Per item found: its id, edit distance, and about where the best passage starts and ends in the plain text."""
        text = plain(text)
        if not self.items or not text:
            return
        starts: dict[int, set[int]] = defaultdict(set)
        for last, (length, places) in self.pieces.iter(text):
            end = last + 1
            begin = end - length
            for item, piece, offset, first, left, right in places:
                # With one edit at most, one half of the piece beside this one is unchanged.
                if first:
                    near = text.startswith(left, end) or text.find(right, end + len(left) - 1, end + len(left) + len(right) + 1) >= 0
                else:
                    near = text.endswith(right, 0, begin) or text.find(left, max(0, begin - len(left) - len(right) - 1), max(0, begin - len(right) + 1)) >= 0
                if near and begin - offset not in starts[item] and self._groups_match(text, item, piece, begin - offset):
                    starts[item].add(begin - offset)
        for item, found in starts.items():
            item_id, pattern, budget, _ = self.items[item]
            best, done = (budget + 1, 0), -1
            for start in sorted(found):
                if start + len(pattern) + budget <= done:
                    continue
                low, done = max(0, start - budget), start + len(pattern) + budget
                distance, end = best_match(pattern, text[low:done])
                best = min(best, (distance, low + end))
            if best[0] <= budget:
                yield item_id, best[0], max(0, best[1] - len(pattern)), best[1]


@functools.lru_cache(maxsize=1)
def finder(items: tuple[tuple[int, str], ...], errors: float) -> LeakFinder:
    """One finder per Python worker and benchmark."""
    return LeakFinder(items, errors)


def find_leaks(docs: DataFrame, benchmark: DataFrame, errors: float = 0.1) -> DataFrame:
    """One row per document and benchmark item that it contains: ``doc_id``, ``item_id``, ``distance``, ``start``, ``end``.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``.
    Case and the amount of white space do not count. ``start`` and ``end`` are
    places in the text with single spaces. Null or empty texts and items match
    nothing; repeated documents and items give a row each; other columns are
    ignored. The benchmark is sent to every task, so it must fit in memory.
    """
    items = tuple((r.item_id, r.text) for r in benchmark.select("item_id", "text").where("text is not null").collect())
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        find = finder(shared.value, errors).find
        for batch in batches:
            found = [(i, *leak) for i, text in zip(batch["doc_id"].astype("Int64"), batch["text"]) for leak in find(text)]
            yield pd.DataFrame(found, columns=["doc_id", "item_id", "distance", "start", "end"]).astype({"doc_id": "Int64", "item_id": "Int64"})

    columns = docs.select("doc_id", F.col("text").cast("string"))
    return columns.mapInPandas(search, "doc_id long, item_id long, distance int, start int, end int")
