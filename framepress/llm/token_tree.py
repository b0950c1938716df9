"""Token counts that follow edits without encoding the whole document again.

A document is cut into leaves of some words each. Leaves start at white space
behind a word, where tokenizers of the supported kind always start a new piece, so
each leaf's tokens can be counted alone. A segment tree holds the sums. An edit
re-encodes the leaves that it touches, and further neighbours only while the edited
text no longer starts or ends at such a place; then the sums above them are updated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framepress.llm import tokenizing

LEAF = regex.compile(r"(?:\p{White_Space}*+\P{White_Space}++){1,32}+|\p{White_Space}++")
CLEAN_CUT = regex.compile(r"\P{White_Space}\p{White_Space}")


class TokenTree:
    """Leaves of one document and, in ``sums``, a binary tree of their token counts (root at 1)."""

    def __init__(self, text: str, count):
        self.count = count
        self.leaves = LEAF.findall(text) or [""]
        self.starts = np.cumsum([0, *map(len, self.leaves)])
        self.base = 1 << max(0, len(self.leaves) - 1).bit_length()
        self.sums = np.zeros(2 * self.base, "i8")
        self.sums[self.base : self.base + len(self.leaves)] = [count(leaf) for leaf in self.leaves]
        for i in range(self.base - 1, 0, -1):
            self.sums[i] = self.sums[2 * i] + self.sums[2 * i + 1]
        self.encoded = 0

    @property
    def total(self) -> int:
        return int(self.sums[1])

    def _set(self, leaf: int, text: str, tokens: int) -> None:
        self.leaves[leaf] = text
        i = self.base + leaf
        change = tokens - self.sums[i]
        while i:
            self.sums[i] += change
            i //= 2

    def edit(self, edits: list[tuple[int, int, str]]) -> None:
        """Replace ``text[start:stop]`` for each (start, stop, new text); places are those of the first text.

        Edits are applied in order of their start; one that begins before the end of
        the edit before it is cut short to what that one left. Places beyond the text mean its end.
        """
        size = int(self.starts[-1])
        groups: list[list] = []
        done = 0
        for start, stop, new in sorted(edits):
            start = min(max(start, done), size)
            stop = done = min(max(stop, start), size)
            first = min(int(np.searchsorted(self.starts, start, "right")), len(self.leaves)) - 1
            last = max(first, int(np.searchsorted(self.starts, stop, "left")) - 1)
            if groups and first <= groups[-1][1]:
                groups[-1][1] = max(last, groups[-1][1])
                groups[-1][2].append((start, stop, new))
            else:
                groups.append([first, last, [(start, stop, new)]])
        self._apply(groups)

    def _apply(self, groups: list[list]) -> None:
        """Change the leaves ``first`` to ``last`` of each group, and join neighbours that no longer part cleanly."""
        parts: list[tuple[int, str, bool]] = []
        at = 0
        for first, last, changes in [*groups, [len(self.leaves), 0, []]]:
            parts += [(i, self.leaves[i], False) for i in range(at, first)]
            at = last + 1
            if changes:
                offset, old = int(self.starts[first]), "".join(self.leaves[first : last + 1])
                new, done = [], 0
                for start, stop, text in changes:
                    new += [old[done : start - offset], text]
                    done = stop - offset
                parts.append((first, "".join([*new, old[done:]]), True))
        joined: list[tuple[int, str, bool]] = []
        for leaf, text, changed in parts:
            if joined and text and not CLEAN_CUT.match(joined[-1][1][-1:] + text[:1]):
                leaf, text, changed = joined[-1][0], joined[-1][1] + text, True
                joined.pop()
            if text:
                joined.append((leaf, text, changed))
        kept = {leaf for leaf, _, _ in joined}
        for leaf in range(len(self.leaves)):
            if leaf not in kept and self.leaves[leaf]:
                self._set(leaf, "", 0)
        for leaf, text, changed in joined:
            if changed:
                self.encoded += len(text)
                self._set(leaf, text, self.count(text))
        self.starts = np.cumsum([0, *map(len, self.leaves)])


def count_after_edits(docs: DataFrame, definition: str) -> DataFrame:
    """Token counts of ``docs`` (``doc_id``, ``text``, ``edits``) before and after their edits.

    ``edits`` is an array of structs ``start``, ``stop``, ``new``: places in characters
    of the old text and what takes their place. Null edits are none; a null text is
    empty, and so is a null ``new``. Returns ``doc_id``, ``tokens_before``,
    ``tokens_after`` and ``encoded_chars`` (how much text the edits had encoded again),
    one row per row; other columns are ignored.
    """

    def recount(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = tokenizing.encoder(definition).count
        for batch in batches:
            rows = []
            for text, edits in zip(batch["text"], batch["edits"]):
                tree = TokenTree(text, count)
                before = tree.total
                tree.edit([(e["start"], e["stop"], e["new"] or "") for e in edits])
                rows.append((before, tree.total, tree.encoded))
            counts = pd.DataFrame(rows, columns=["tokens_before", "tokens_after", "encoded_chars"])
            yield pd.concat([batch[["doc_id"]].astype("Int64").reset_index(drop=True), counts], axis=1)

    none = F.array().cast("array<struct<start:int,stop:int,new:string>>")
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("edits", none).alias("edits"))
    return rows.mapInPandas(recount, "doc_id long, tokens_before long, tokens_after long, encoded_chars long")
