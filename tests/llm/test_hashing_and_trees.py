"""Plain-Python parts against brute force on random small inputs."""

import os
import random
import re

import numpy as np
import pytest

from framepress.llm import chat_repair, tokenizing
from framepress.llm.leaks import LeakFinder, best_match
from framepress.llm.shingles import mixed, shingle_sets
from framepress.llm.signature_tree import linked_groups, similar
from framepress.llm.token_tree import TokenTree


def brute_shingles(text, n):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", folded)
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if len(words) >= n else {tuple(words)} - {()}


def test_shingles_equal_word_runs():
    rng = random.Random(1)
    texts = [None, "", " \n", "a", "A b", "É é", " x "] + [" ".join(rng.choices(["a", "B", "Cc", "dé"], k=rng.randint(0, 20))) for _ in range(400)]
    sets = shingle_sets(texts, 3)
    for _ in range(2000):
        a, b = rng.randrange(len(texts)), rng.randrange(len(texts))
        assert len(np.intersect1d(sets[a], sets[b])) == len(brute_shingles(texts[a], 3) & brute_shingles(texts[b], 3))


@pytest.mark.parametrize("seed", range(8))
def test_tree_links_what_all_pairs_link(seed):
    rng = random.Random(seed)
    bases = [rng.sample(range(10**6), rng.randint(1, 60)) for _ in range(15)]
    sets = []
    for _ in range(rng.randint(2, 120)):
        own = list(rng.choice(bases))
        for _ in range(rng.randint(0, 4)):
            own[rng.randrange(len(own))] = rng.randrange(10**6)
        sets.append(np.unique(mixed(np.array(own, "u8"))))
    groups = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if similar(sets[i], sets[j], 80):
                groups = [groups[i] if g == groups[j] else g for g in groups]
    found = linked_groups(sets, 80).tolist()
    assert len(set(zip(found, groups))) == len(set(found)) == len(set(groups))


def edit_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
        row = new
    return min(row)


def test_bit_parallel_distance():
    rng = random.Random(3)
    for _ in range(1500):
        item, text = "".join(rng.choices("abc", k=rng.randint(1, 9))), "".join(rng.choices("abc", k=rng.randint(0, 15)))
        assert best_match(item, text)[0] == edit_distance(item, text)


def test_edited_passages_are_found_up_to_the_budget():
    rng = random.Random(5)
    item = "".join(rng.choices("abcdefgh ", k=120)).strip()
    finder = LeakFinder(((7, item), (8, "  "), (9, item[:60] + "zzzzzzzzzzzz" + item[60:])), 0.05)
    for edits in range(12):
        changed = list(item)
        for place in rng.sample(range(len(item)), edits):
            changed[place] = rng.choice("xyz")
        text = "q" * 50 + "".join(changed) + "q" * 50
        found = {i: d for i, d, _, _ in finder.find(text)}
        distance = edit_distance(" ".join(item.split()), " ".join(text.lower().split()))
        assert found.get(7) == (distance if distance <= int(0.05 * len(" ".join(item.split()))) else None)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoder(request):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return tokenizing.PieceEncoder(tokenizing.read_definition(tokenizing.default_tokenizer(request.param)))


BITS = [" ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "a", "B", "é", "é", "́", "1", "!", "Σ", "'s", "<|endoftext|>", "中", "the"]


def test_piecewise_ids_equal_the_library(encoder):
    rng = random.Random(2)
    for _ in range(3000):
        text = "".join(rng.choices(BITS, k=rng.randint(0, 25)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_counts_after_edits_equal_a_fresh_count(encoder):
    rng = random.Random(4)
    bits = [b for b in BITS if b != "<|endoftext|>"]
    for _ in range(500):
        text = "".join(rng.choices(bits, k=rng.choice([0, 1, 5, 300])))
        tree = TokenTree(text, encoder.count)
        for _ in range(2):
            edits, at = [], 0
            for _ in range(rng.randint(0, 4)):
                start = rng.randint(at, len(text))
                at = min(len(text), start + rng.choice([0, 1, 3, 80]))
                edits.append((start, at, "".join(rng.choices(bits, k=rng.randint(0, 3)))))
            for start, stop, new in sorted(edits, reverse=True):
                text = text[:start] + new + text[stop:]
            tree.edit(edits)
            assert "".join(tree.leaves) == text
            assert tree.total == encoder.count(text)


def test_small_edit_encodes_little_of_a_long_text(encoder):
    tree = TokenTree("some words of text " * 5000, encoder.count)
    tree.edit([(50_000, 50_001, "x")])
    assert 0 < tree.encoded < 1000


def test_cheapest_repair_equals_trying_all(monkeypatch):
    rng = random.Random(6)
    steps = chat_repair.STEPS

    def cheapest(roles, state):
        return min((steps[roles[0]][state, s] + cheapest(roles[1:], s) for s in range(1, 4)), default=0) if roles else 0.0

    for _ in range(200):
        roles = rng.choices([None, 1, 2, 3], k=rng.randint(1, 6))
        states = chat_repair.best_states([steps[r] for r in roles], 0)
        cost = sum(steps[r][a, b] for r, a, b in zip(roles, [0, *states], states))
        assert cost == cheapest(roles, 0) == chat_repair.stretch_costs(roles)[0].min()
