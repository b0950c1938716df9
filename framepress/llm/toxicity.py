"""Toxicity scores from weak supervision.

Single labels are noisy and few, so they only serve to find voters: words and word
beginnings that are far more common in toxic texts. Each voter votes "toxic" for
the texts it occurs in. A generative label model then estimates, without looking
at the labels again, how often each voter is right and which voters merely repeat
each other, and gives every text a probability of being toxic. On these
probabilities, rounded to the likelier class, a linear classifier over many more
words is trained, which scores any text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = re.compile(r"[^\W\d_]+")
BEGINNINGS = range(4, 8)
REMEMBERED = 50_000


def word_features(word: str) -> tuple[str, ...]:
    """A word and its beginnings of 4 to 7 letters, marked with ``*``."""
    return (word, *[word[:n] + "*" for n in BEGINNINGS if len(word) >= n])


def choose_voters(present: np.ndarray, toxic: np.ndarray, most: int) -> list[int]:
    """Columns of ``present`` that together cover the toxic rows several times over, best first."""
    need, chosen = toxic.astype(float), []
    free = np.ones(present.shape[1], bool)
    clean = present[~toxic].sum(0)
    for _ in range(min(most, present.shape[1])):
        gain = np.where(free, need @ present - 2 * clean, -np.inf)
        best = int(gain.argmax())
        if gain[best] <= 0:
            break
        chosen.append(best)
        free[best] = False
        need[present[:, best] > 0] /= 2
    return chosen


def label_model(votes: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Probability that each row is of the voted-for class, from votes (rows x voters, 0 or 1) alone.

    Expectation maximisation for how often each voter fires on either class. Voters
    that still agree once the class is known are correlated; of each group of such
    voters only the strongest one that fires counts. A voter that does not fire
    abstains; one more voter fires where all others abstain, and speaks for the other class.
    """
    votes = np.column_stack([votes, votes.sum(1) == 0]).astype(float)
    guess = np.where(votes[:, -1] > 0, 0.02, 0.95)
    for _ in range(rounds):
        share = np.clip(guess.mean(), 1e-3, 0.5)
        fires = [(votes.T @ g + 0.1) / (g.sum() + 1) for g in (guess, 1 - guess)]
        left = votes - np.outer(guess, fires[0]) - np.outer(1 - guess, fires[1])
        spread = np.sqrt((left**2).sum(0)) + 1e-9
        repeats = np.clip(left.T @ left / np.outer(spread, spread), 0, 1)
        group = np.arange(votes.shape[1])
        for _ in group:
            group = np.where(repeats > 0.2, group, len(group)).min(1)
        each = votes * np.log(fires[0] / fires[1])
        odds = sum(each[:, group == g].max(1) + each[:, group == g].min(1) * (each[:, group == g].max(1) <= 0) for g in np.unique(group))
        guess = 1 / (1 + np.exp(-np.clip(odds + np.log(share / (1 - share)), -30, 30)))
    return guess


def fit_linear(present: np.ndarray, target: np.ndarray, penalty: float = 0.1, rounds: int = 25) -> np.ndarray:
    """Weights of a logistic model (last one: the constant) for targets between 0 and 1, by Newton's method."""
    x = np.hstack([present, np.ones((len(present), 1))]).astype(float)
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p) + 1e-6)) @ x + np.diag(ridge), x.T @ (target - p) - ridge * weights)
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def train(words: list[str], toxic: np.ndarray, voters: int = 80, features: int = 600) -> dict[str, float]:
    """Weights by feature (constant under ``""``) learnt from each text's distinct words, parted by spaces, and its label.

    Features of toxic texts are counted first, and only the repeated ones are looked
    for in the others, so that memory holds no other words of the clean texts.
    """
    own = lambda text: {f for word in text.split() for f in word_features(word)}
    in_toxic = Counter(f for text, t in zip(words, toxic) if t for f in own(text))
    in_toxic = {f: n for f, n in in_toxic.items() if n >= 4}
    in_clean = Counter(f for text, t in zip(words, toxic) if not t for f in own(text) if f in in_toxic)
    n_toxic, n_clean = max(1, int(toxic.sum())), max(1, int((~toxic).sum()))
    rated = {f: np.log((n + 0.5) / (n_toxic + 1)) - np.log((in_clean[f] + 0.5) / (n_clean + 1)) for f, n in in_toxic.items()}
    names = sorted(rated, key=lambda f: (-rated[f] * np.sqrt(in_toxic[f]), f))[:features]
    if not names:
        return {"": float(np.log((toxic.sum() + 0.5) / (n_clean + 0.5)))}
    place = {f: i for i, f in enumerate(names)}
    present = np.zeros((len(words), len(names)), "f4")
    for row, text in zip(present, words):
        row[[place[f] for f in own(text) if f in place]] = 1
    chosen = choose_voters(present, toxic, voters)
    posterior = label_model(present[:, chosen]) if chosen else toxic.astype(float)
    return dict(zip([*names, ""], fit_linear(present, (posterior >= 0.5).astype(float)).tolist()))


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_labelled: int = 6000) -> dict[str, float]:
    """Learn weights from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    At most ``most_labelled`` labelled documents are used, chosen by a hash of their
    id; only their distinct words come to the driver. Null labels and ids are left
    out; a document with several labels counts as toxic if one says so. Without
    usable labels every text scores 0.5 or below.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled)

    def distinct_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "words": [" ".join(sorted(set(WORDS.findall(t.lower())))) for t in batch["text"]]})

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(sample), "doc_id").select("toxic", "text")
    rows = sorted(texts.mapInPandas(distinct_words, "toxic int, words string").collect())
    return train([r.words for r in rows], np.array([r.toxic == 1 for r in rows], bool))


def toxicity(text: Column, weights: dict[str, float]) -> Column:
    """Score from 0 to 1 of each whole text; higher means more likely toxic. Null counts as empty."""
    features = {f: w for f, w in weights.items() if f}
    constant = weights[""]

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        known: dict[str, tuple[str, ...]] = {}

        def one(t: str | None) -> float:
            found: set[str] = set()
            for word in set(WORDS.findall(t.lower())) if t else ():
                own = known.get(word)
                if own is None:
                    own = tuple(f for f in word_features(word) if f in features)
                    if len(known) < REMEMBERED:
                        known[word] = own
                found.update(own)
            return constant + sum(features[f] for f in sorted(found))

        return 1 / (1 + np.exp(-texts.map(one, na_action=None).astype(float).clip(-30, 30)))

    return score(text)
