"""Secrets in texts: known forms, and values behind a credential's name that are hard to guess.

Known forms are assignments (``api_key = ...``), cloud access keys and long
hexadecimal runs. Other values are judged by the guesses it would take to find them:
the cheapest way to build the value from common words, dates, repeated parts, walks
over the keyboard and single characters. A placeholder such as ``changeme`` or
``********`` costs few guesses and is left alone, whatever name stands before it.
"""

from __future__ import annotations

import base64
import functools
import re
from bisect import bisect_right
from math import comb, log2

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Forms found by pattern alone, in the order of their names in results: pattern, group that must be long enough, and its least length.
FORMS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    # Runs of characters of one class: asking for the least length at once finds the same ones.
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
KINDS = [*FORMS, "guess"]
# A value stands behind a credential's name (in several languages) and a mark, or with a user's name in an address.
MARK = re.compile(r":=|=>|[:=]")
NAME = re.compile(
    r"(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|auth(?:orization)?|(?:api|access|private|secret|account)[_-]?key"
    r"|passwort|kennwort|contraseña|clave|mot de passe|mdp|senha)[\"']?\s?\Z", re.I
)
LONGEST_NAME = 16
VALUE = re.compile(r"""\s?(?:bearer\s|basic\s)?(?:"([^"\s]+)"|'([^'\s]+)'|([^\s"']+))""", re.I)
IN_ADDRESS = re.compile(r"://[^\s/:@]+:([^\s/@]+)@")
# Names of places where a value is kept, not values.
REFERENCE = re.compile(r"[$%<{\[(]|(?:process|os|env|config|settings|secrets)\.", re.I)
CLOSING = ".,;:)]}>"
LEAST_BITS = 33.0

LINK_BITS = 1.5
SPOKEN_AS = str.maketrans("@4310$57!", "aaeiossti")
LONGEST_WORD = 24
LONGEST_UNIT = 8
ROWS = ["`1234567890-=", " qwertyuiop[]\\", " asdfghjkl;'", " zxcvbnm,./"]
ALPHABET = "abcdefghijklmnopqrstuvwxyz"
WALK_START_BITS, TURN_BITS = log2(47), log2(6)
YEAR = r"(?:19|20)\d\d"
DATES = [
    (re.compile(rf"{YEAR}([-/._]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])"), log2(365 * 120)),
    (re.compile(rf"(?:0?[1-9]|[12]\d|3[01])([-/._]?)(?:0?[1-9]|[12]\d|3[01])\1(?:{YEAR}|\d\d)"), log2(2 * 365 * 120)),
    (re.compile(YEAR), log2(120)),
]


def common_words(path: str) -> dict[str, float]:
    """Guess cost in bits of the words in a rank file (base64 token and rank per line, frequent ones first).

    Whole words are the tokens that start with a space and hold letters only.
    """
    bits: dict[str, float] = {}
    with open(path, "rb") as lines:
        for line in lines:
            word = base64.b64decode(line.split()[0]).decode("utf-8", "replace")
            if word[:1] == " " and len(word) > 3 and word[1:].isalpha():
                bits.setdefault(word[1:].lower(), log2(len(bits) + 2))
    return bits


@functools.cache
def walks() -> list[dict[str, tuple[int, int]]]:
    """For two characters side by side, the direction of the step from one to the other: over the keyboard, and along the alphabet."""
    places = {c: (x, y) for y, row in enumerate(ROWS) for x, c in enumerate(row) if c != " "}
    near = {a + b: (x2 - x, y2 - y) for a, (x, y) in places.items() for b, (x2, y2) in places.items() if a != b and abs(x2 - x) <= 1 and abs(y2 - y) <= 1}
    return [near, {a + b: (1, 0) for a, b in zip(ALPHABET, ALPHABET[1:])} | {b + a: (-1, 0) for a, b in zip(ALPHABET, ALPHABET[1:])}]


def character_bits(c: str) -> float:
    return log2(10) if c.isdigit() else log2(26) if "a" <= c.lower() <= "z" else log2(33) if c.isascii() else 7.0


def case_bits(part: str) -> float:
    """Guesses for the capitals of a word: none, the first or all, or any choice of them."""
    capitals = sum(c.isupper() for c in part)
    return 0.0 if not capitals else 1.0 if capitals == len(part) or part[0].isupper() and capitals == 1 else log2(comb(len(part), capitals)) + 1


def guess_bits(value: str, words: dict[str, float]) -> float:
    """Bits of guesswork in ``value``: the least sum over all ways to cut it into cheap parts and single characters."""
    n, folded = len(value), value.lower()
    spoken = folded.translate(SPOKEN_AS)
    # Per unit length, how far the value goes on repeating itself from each place.
    same = [[0] * (n + 1) for _ in range(LONGEST_UNIT + 1)]
    for unit in range(1, min(LONGEST_UNIT, n - 1) + 1):
        row = same[unit]
        for i in range(n - unit - 1, -1, -1):
            row[i] = row[i + 1] + 1 if value[i] == value[i + unit] else 0
    best = [0.0] + [float("inf")] * n
    for i in range(n):
        here = best[i]
        best[i + 1] = min(best[i + 1], here + character_bits(value[i]))
        for j in range(i + 3, min(i + LONGEST_WORD, n) + 1):
            rank = words.get(folded[i:j])
            if rank is None and (rank := words.get(spoken[i:j])) is not None:
                rank += 1
            if rank is not None:
                best[j] = min(best[j], here + LINK_BITS + rank + case_bits(value[i:j]))
        if value[i].isdigit():
            for date, bits in DATES:
                if found := date.match(value, i):
                    best[found.end()] = min(best[found.end()], here + LINK_BITS + bits)
        for unit in range(1, LONGEST_UNIT + 1):
            times = same[unit][i] // unit + 1
            if times > 1:
                one = min(sum(map(character_bits, value[i : i + unit])), words.get(folded[i : i + unit], float("inf")))
                end = i + times * unit
                best[end] = min(best[end], here + LINK_BITS + one + log2(times))
        for steps in walks():
            turns, direction, j = 0.0, None, i + 1
            while j < n and (way := steps.get(folded[j - 1 : j + 1])):
                turns, direction, j = turns + (TURN_BITS if way != direction else 0.0), way, j + 1
                if j - i >= 3:
                    best[j] = min(best[j], here + LINK_BITS + WALK_START_BITS + turns + log2(j - i))
    return best[n]


def named_values(text: str) -> set[tuple[int, int]]:
    """Start and end of every value behind a credential's name."""
    found = {m.span(1) for m in IN_ADDRESS.finditer(text)}
    for mark in MARK.finditer(text):
        if NAME.search(text, max(0, mark.start() - LONGEST_NAME), mark.start()) and (m := VALUE.match(text, mark.end())):
            start, end = m.span(m.lastindex)
            found.add((start, start + len(m[3].rstrip(CLOSING)) if m[3] else end))
    return {(start, end) for start, end in found if start < end and not REFERENCE.match(text, start)}


def secrets(text: str | None, words: dict[str, float], least_bits: float = LEAST_BITS) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret in a whole text, by start and then kind.

    A value that is hard to guess is listed as ``guess`` unless a known form, or such a value before it, covers all of it.
    """
    if not text:
        return []
    found = [(m.start(), k, m.end()) for k, (form, part, least) in enumerate(FORMS.values()) for m in form.finditer(text) if m.end(part) - m.start(part) >= least]
    found.sort()
    starts, reach = [s for s, _, _ in found], []
    for _, _, end in found:
        reach.append(max(end, reach[-1] if reach else 0))
    guessed = 0
    for start, end in sorted(named_values(text)):
        known = bisect_right(starts, start)
        if end > max(guessed, reach[known - 1] if known else 0) and guess_bits(text[start:end], words) >= least_bits:
            found.append((start, len(FORMS), end))
            guessed = end
    return [(KINDS[k], start, end) for start, k, end in sorted(found)]


def find_secrets(docs: DataFrame, words: dict[str, float], least_bits: float = LEAST_BITS) -> DataFrame:
    """``docs`` with ``secrets``: kind, start and end (in characters, end exclusive) of every secret in ``text``.

    Kinds are ``assign``, ``access`` and ``hex`` for known forms and ``guess`` for other
    values behind a credential's name that take at least ``least_bits`` bits of guesses.
    ``words`` gives the guess cost of common words and goes to every task. Null and
    empty texts have no secrets. Other columns pass through, but for one named
    ``secrets``; repeated rows are treated alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(words)

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in secrets(text, shared.value, least_bits)] for text in texts])

    return docs.withColumn("secrets", scan(F.col("text").cast("string")))
