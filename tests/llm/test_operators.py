"""Operators on small tables that hold nulls, empty and long texts, ties, repeated rows and clashing columns."""

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from framepress.llm import chat_repair, components, exact_copies, leaks, mixing, near_copies, surrogates, token_store, tokenizing, token_tree, toxicity, url_trust
from tests.llm.test_hashing_and_trees import brute_shingles

DOCS = "doc_id long, text string, source string, size int, mix int, host string, value string, digest string"


def docs(spark, rows):
    """Rows of (doc_id, text, source) with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, s, 1, 2, "h", "v", "d") for i, t, s in rows], DOCS)


def odd_texts(seed, n=60):
    rng = random.Random(seed)
    texts = [None, "", " ", "A", "a", "É", "é", "word " * 30_000]
    texts += [" ".join(rng.choices(["the", "The", "cat", "sat", "über", "on"], k=rng.randint(0, 12))) for _ in range(n)]
    return [(i, t, rng.choice([None, "", "a", "b", "B"])) for i, t in enumerate(texts)]


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_copies(spark):
    rows = odd_texts(1) + [(1000 + i, "Copy", "a") for i in range(200)] + [(5000, "twice", "a")] * 2
    for support in (0.001, 0.2):
        found = exact_copies.mark_copies(docs(spark, rows), support).collect()
        groups = defaultdict(list)
        for i, t, _ in rows:
            groups[fold(t)].append(i)
        expected = sorted((i, max(groups[fold(t)]), len(groups[fold(t)]), hashlib.sha256(fold(t).encode()).hexdigest()) for i, t, _ in rows)
        assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == expected
        assert sum(r.kept for r in found) == len(groups)
        assert all(r.doc_id == r.keep_id for r in found if r.kept)


def expected_targets(sizes):
    """Shares handed out again and again until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, free, left = {}, set(names), 1.5 * sum(sizes.values())
    while free:
        level = left / sum(weight[s] for s in free)
        above = {s for s in free if weight[s] * level > 2 * sizes[s]}
        if not above:
            return target | {s: weight[s] * level for s in free}
        target |= {s: 2 * sizes[s] for s in above}
        left -= sum(2 * sizes[s] for s in above)
        free -= above
    return target


@pytest.mark.parametrize("seed", range(3))
def test_mix_meets_its_targets(spark, seed):
    rows = odd_texts(seed, 300)[: 7 if seed == 2 else None]
    found = mixing.mix_sources(docs(spark, rows)).select("doc_id", "source", "mix.*").collect()
    assert len(found) == len(rows)
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, _ in rows}
    sizes, taken, longest = defaultdict(int), defaultdict(int), defaultdict(int)
    for i, _, s in rows:
        sizes[s] += size[i]
        longest[s] = max(longest[s], size[i])
    targets = expected_targets(sizes)
    for r in found:
        assert (r.size, r.source_size) == (size[r.doc_id], sizes[r.source])
        assert r.target == pytest.approx(targets[r.source])
        assert r.taken in (0, r.size, 2 * r.size)
        taken[r.source] += r.taken
    for s in sizes:
        assert abs(taken[s] - targets[s]) <= longest[s] / 2 + 1e-6
    again = mixing.mix_sources(docs(spark, rows).repartition(3)).select("doc_id", "source", "mix.*").collect()
    assert sorted(found, key=lambda r: r.doc_id) == sorted(again, key=lambda r: r.doc_id)


def test_mix_divides_repeated_rows(spark):
    """One row fills most of its source; the mix takes as many of its copies as the target allows."""
    rows = [(1, "a b c d", "a")] * 400 + [(i, "x y", "a") for i in range(2, 52)] + [(None, None, "a")] * 9 + [(60, "p q r", "b")] * 300
    found = mixing.mix_sources(docs(spark, rows).repartition(7)).select("source", "doc_id", "mix.*").collect()
    assert len(found) == len(rows)
    for source in ("a", "b"):
        own = [r for r in found if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 2
    again = mixing.mix_sources(docs(spark, rows).repartition(2)).select("source", "doc_id", "mix.*").collect()
    assert sorted(map(str, found)) == sorted(map(str, again))


def test_near_copies_equal_all_pairs(spark):
    rng = random.Random(9)
    bases = [[f"w{rng.randrange(4000)}" for _ in range(rng.choice([2, 4, 30, 90]))] for _ in range(12)]
    rows = [(0, None, None), (1, "", None), (2, " ", None), (3, "x", None), (4, "X", None)]
    for i in range(5, 150):
        words = list(rng.choice(bases))
        for _ in range(rng.randint(0, 2)):
            words[rng.randrange(len(words))] = f"w{rng.randrange(4000)}"
        rows.append((i, " ".join(words), None))
    table = docs(spark, [*rows, (None, "x", None)])
    for words, percent in ((3, 90), (5, 80)):
        root = {i: i for i, _, _ in rows}
        sets = {i: brute_shingles(t, words) for i, t, _ in rows}
        for i in root:
            for j in range(i):
                if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                    a, b = sorted((root[i], root[j]))
                    root = {k: a if r == b else r for k, r in root.items()}
        found = near_copies.linked_documents(table, words, percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), root[i]) for i in root} | {None: (1, None)}


def test_slices_of_a_large_block_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "SLICE_BYTES", 2000)
    base = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(base[:i] + ["other"] + base[i + 1 :]), None) for i in range(60)]
    found = near_copies.linked_documents(docs(spark, rows), 3, 80).collect()
    assert {r.component_id for r in found} == {0}


def test_components_follow_long_chains(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (102, 101), (7, 7)]
    found = components.components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == {i: 0 for i in range(1, 41)} | {101: 100, 102: 100}


def test_leaks(spark):
    item = "what is the largest planet that circles the sun and how many moons does it have"
    benchmark = spark.createDataFrame([(1, item, 0), (2, None, 0), (3, "", 0)], "item_id long, text string, doc_id int")
    rows = [(1, f"before\n{item.upper()} after", None), (2, item.replace("largest", "larges"), None), (3, "clean", None), (4, None, None), (None, item, None)]
    found = leaks.find_leaks(docs(spark, rows), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.distance) for r in found} == {(1, 1, 0), (2, 1, 1), (None, 1, 0)}
    assert leaks.find_leaks(docs(spark, rows), benchmark.limit(0)).count() == 0
    reworded = leaks.find_leaks(docs(spark, [(1, f"so {item.replace('circles', 'surrounds')} then", None)]), benchmark).collect()
    assert [(r.doc_id, r.item_id, r.distance) for r in reworded] == [(1, 1, 7)]


def test_leak_search_equals_comparing_every_item():
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abe", k=rng.randint(1, 6)))
    items = tuple((i, " ".join(word() for _ in range(rng.choice([1, 3, 12, 30])))) for i in range(40))
    n_found = 0
    for errors in (0.05, 0.1, 0.2):
        finder = leaks.LeakFinder(items, errors)
        for _ in range(60):
            passage = list(rng.choice(items)[1])
            for _ in range(rng.randint(0, int(errors * len(passage)) + 1)):
                at = rng.randrange(len(passage))
                passage[at : at + rng.randint(0, 1)] = rng.choices("abe", k=rng.randint(0, 1))
            text = leaks.plain(f"{word()} {word()} {''.join(passage)} {word()}")
            expected = {(i, d) for i, item in items if (d := leaks.best_match(item, text)[0]) <= int(errors * len(item))}
            assert {(i, d) for i, d, _, _ in finder.find(text)} == expected
            n_found += len(expected)
    assert n_found > 100


@pytest.fixture(scope="module")
def definition():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return tokenizing.read_definition(tokenizing.default_tokenizer("word_bpe_49k.json"))


def test_token_files_round_trip(spark, definition, monkeypatch):
    rows = sorted(odd_texts(5, 200), key=lambda r: hash(r[1]))
    found = token_store.read_tokens(spark, token_store.write_tokens(docs(spark, rows), definition, end_id=2)).collect()
    tokenizer, start = tokenizing.encoder(definition).tokenizer, 0
    expected = []
    for i, text, _ in sorted(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, found)) == expected
    twice = docs(spark, [(None, "a", None), (3, "b", None), (3, "b c", None)])
    read = token_store.read_tokens(spark, token_store.write_tokens(twice, definition, end_id=2)).orderBy("start").collect()
    assert [r.doc_id for r in read] == [None, 3, 3]
    assert token_store.read_tokens(spark, token_store.write_tokens(twice.limit(0), definition, end_id=2)).count() == 0


def test_single_documents_of_a_shard(tmp_path):
    dictionary = token_store.train_dictionary([np.arange(i, i + 40, dtype="<u2").tobytes() for i in range(200)], 1024)
    writer = token_store.ShardWriter(f"{tmp_path}/x.tokens", dictionary, 2)
    arrays = [np.arange(i, i + 30) for i in range(50)]
    for i, ids in enumerate(arrays):
        writer.add(i, ids)
    writer.close()
    reader = token_store.ShardReader(f"{tmp_path}/x.tokens", dictionary)
    assert reader.document(37).tolist() == arrays[37].tolist()
    with pytest.raises(ValueError):
        token_store.ShardReader(f"{tmp_path}/x.tokens", b"another dictionary")


def test_counts_after_edits(spark, definition):
    rows = [(1, "one two three", [(4, 7, "2")]), (2, None, None), (3, "a b", [(9, 12, None)]), (None, "", [(0, 0, "new text")])]
    table = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start:int,stop:int,new:string>>")
    count = tokenizing.encoder(definition).count
    found = {r.doc_id: (r.tokens_before, r.tokens_after) for r in token_tree.count_after_edits(table, definition).collect()}
    assert found == {1: (count("one two three"), count("one 2 three")), 2: (0, 0), 3: (2, 2), None: (0, count("new text"))}


# The personal data in these texts are made up for the test.
PRIVATE = [
    (1, "Mail anna.b7@mail.example.com or ANNA.B7@mail.example.com, call +1 (017) 555-7713.", None),
    (2, "anna.b7@mail.example.com paid with 4952 9359 0025 3052 from 169.122.221.182", None),
    (3, 'token = "2abc7ff0ca1fb0e3c000a0eb00112233aa10bdde" Mrs. Anna Smith met Mr. John Smith and Frau Müller. г-жа Анна Иванова', None),
    (4, "nothing private: 12 cats, 3.5 dogs, version 2.0", None),
    (5, None, None),
    (5, "10.0.0.1", None),
    (None, "10.0.0.1 " + "a" * 50_000, None),
]


def test_stand_ins(spark):
    found = surrogates.replace_personal_data(docs(spark, PRIVATE), "key").collect()
    text = {r.doc_id: r.text for r in found if r.text is not None}
    assert len(found) == len(PRIVATE) and text[4] == PRIVATE[3][1]
    for old in ("anna.b7", "017", "4952", "169.122", "2abc7ff0", "Anna", "Smith", "John", "Müller", "Иванова", "10.0.0.1"):
        assert not any(old in t for t in text.values()), old
    mail = re.search(r"Mail (\S+@\S+) or", text[1])[1]
    assert re.fullmatch(r"[a-z]{4}\.[a-z]\d@[a-z]{4}\.[a-z]{7}\.com", mail) and text[2].startswith(mail)
    assert re.search(r"\+\d \(\d{3}\) \d{3}-\d{4}\.", text[1]) and re.search(r"\d{4} \d{4} \d{4} \d{4} from (\d+\.){3}\d+$", text[2])
    names = re.search(r"Mrs\. (\w+) (\w+) met Mr\. (\w+) (\w+) and Frau (\w+)\. г-жа ([А-Яа-я]+) ([А-Яа-я]+)$", text[3])
    assert names and names[2] == names[4] and names[1].endswith(("lia", "nna")) and names[3].endswith(("rik", "ton"))
    assert text[5] == text[None].split()[0]


def test_clashing_stand_ins_draw_again(spark):
    """Of all 1-digit endings some draw alike; in the end each has its own and none is a real one."""
    values = [f"a@b.c{i}x" for i in range(26)] + [f"{c}@b.cc" for c in "abcdefghijkl"]
    table = spark.createDataFrame([(v,) for v in values], "value string")
    redrawn = {r.value: r.replacement for r in surrogates.clashing_draws(table, "k").collect()}
    first = {r.value: r.s for r in table.select("value", surrogates.stand_in(F.col("value"), "k", F.lit(0)).alias("s")).collect()}
    final = first | redrawn
    assert len(set(final.values())) == len(values) and not set(final.values()) & set(values)


def test_more_forms_and_bare_names(spark):
    """The names, numbers and secrets are made up for the test."""
    rows = [
        (1, "Dr. Jane Doe met Mr Smith. Later Smith left, and Jane's friend Herr Dr. von Berg-Tal called J. Smithson.", None),
        (2, "Call 06 12 34 56 78, 555 123 4567, 020 7946 0958 or 0171/1234567 by 05/2020, 12 000 000 times.", None),
        (3, """token = "zQ9-xw_Lm!pR" api_key: 'plainwords' password=hunter2hunter2 password: required""", None),
        (4, "Smith and Jane without titles", None),
    ]
    text = {r.doc_id: r.text for r in surrogates.replace_personal_data(docs(spark, rows), "key").collect()}
    names = re.fullmatch(r"Dr\. (\w+) (\w+) met Mr (\w+)\. Later (\w+) left, and (\w+)'s friend Herr Dr\. von (\w+) called J\. Smithson\.", text[1])
    assert names and names[3] == names[4] != "Smith" and names[1] == names[5] != "Jane" and names[2] != "Doe"
    form = r"Call \d\d \d\d \d\d \d\d \d\d, \d{3} \d{3} \d{4}, \d{3} \d{4} \d{4} or \d{4}/\d{7} by 05/2020, 12 000 000 times\."
    assert re.fullmatch(form, text[2]) and not any(n in text[2] for n in ("06 12", "555 123", "7946", "1234567"))
    secrets = re.fullmatch(r"""token = "(\S+)" api_key: '(\w+)' password=(\w+) password: required""", text[3])
    assert secrets and not {"zQ9-xw_Lm!pR", "plainwords", "hunter2hunter2"} & set(secrets.groups())
    assert text[4] == rows[3][1]


def test_names_outnumber_short_stand_ins(spark, monkeypatch):
    """With two syllables to choose from, only longer names can part so many; a surname stays one across titles."""
    few = {script: (["ba", "be"] * 8, female, male) for script, (_, female, male) in surrogates.SYLLABLES.items()}
    monkeypatch.setattr(surrogates, "SYLLABLES", few)
    names = [f"N{a}{b}" for a in "abcdef" for b in "abcdef"]
    rows = [(i, f"Mr {name} and Mr John {name}", None) for i, name in enumerate(names)]
    found = [re.fullmatch(r"Mr (\w+) and Mr (\w+) (\w+)", r.text) for r in surrogates.replace_personal_data(docs(spark, rows), "key").collect()]
    assert all(m[1] == m[3] for m in found)
    assert len({m[1] for m in found}) == len(names) and len({m[2] for m in found}) == 1


def test_url_rules_and_links(spark):
    link = lambda *hosts: "".join(f'<a href="https://{h}/x">x</a>' for h in hosts)
    pages = [
        (1, "HTTP://Good.ORG/fr/1?x", link("friend.com")), (2, "http://friend.com/#a", link("good.org")), (3, "http://bad.net/a", "<p>"),
        (4, "http://farm.com/1", link("bad.net", "bad.net")), (5, None, None), (6, "no scheme", ""), (7, "http://a.example.net/en/x", None),
        (8, "http://a.example.net/de", None), (9, "http://xnet/", None), (10, "http://net", None), (11, "http://alone.com/", None), (11, "http://alone.com/", None),
    ]
    rules = [("net/", "block"), ("example.net/en/", "allow"), ("org/fr/", "allow")]
    table = spark.createDataFrame([(*p, "r") for p in pages], "page_id long, url string, html string, rule string")
    found = {r.page_id: r for r in url_trust.judge_urls(table, rules).collect()}
    assert {i: r.rule for i, r in found.items() if r.rule} == {1: "org/fr/", 3: "net/", 7: "example.net/en/", 8: "net/"}
    assert {i for i, r in found.items() if r.verdict == "block"} == {3, 4, 8}
    assert (found[1].host, found[1].path, found[2].path, found[5].host, found[6].path) == ("good.org", "/fr/1", "/", "", "")


def test_blocked_section_says_nothing_about_other_pages(spark):
    pages = [(i, f"https://shop.com/{'de' if i % 2 else 'en'}/{i}", None) for i in range(20)] + [(90, "https://fan.com/", '<a href="//shop.com/en/2">')]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = url_trust.judge_urls(table, [("shop.com/de/", "block"), ("org/", "allow")]).collect()
    assert {r.page_id for r in found if r.verdict == "block"} == {i for i in range(20) if i % 2}


def test_link_rank_equals_matrix_iteration(spark):
    rng = np.random.default_rng(1)
    part = rng.random((6, 6)) * (rng.random((6, 6)) < 0.4)
    part = np.divide(part, part.sum(1, keepdims=True), out=np.zeros_like(part), where=part.sum(1, keepdims=True) > 0)
    seed = np.array([0.5, 0.5, 0, 0, 0, 0])
    rank = seed
    for _ in range(5):
        passed = 0.85 * rank @ part
        rank = passed + seed * (1 - passed.sum())
    links = spark.createDataFrame([(f"h{i}", f"h{j}", float(part[i, j])) for i in range(6) for j in range(6) if part[i, j]], "src string, dst string, part double")
    seeds = spark.createDataFrame([("h0", 0.5), ("h1", 0.5)], "host string, seed double")
    found = {r.host: r.rank for r in url_trust.link_rank(links, seeds, 5, 0.85).collect()}
    assert [found.get(f"h{i}", 0.0) for i in range(6)] == pytest.approx(rank.tolist())


def test_toxicity_learns_from_few_labels(spark):
    """Made-up words stand for insults."""
    rng = random.Random(8)
    plain, bad = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)], ["blarg", "snorf", "quib", "zonk"]
    rows, labels = [], []
    for i in range(600):
        toxic = i % 5 == 0
        words = rng.choices(plain, k=40) + (rng.sample(bad, 2) if toxic else [])
        rng.shuffle(words)
        rows.append((i, " ".join(words), None))
        labels.append((i, int(toxic)))
    table = docs(spark, [*rows, (600, None, None), (601, "", None), (None, "wordaa", None)])
    marks = spark.createDataFrame([*labels[:400], labels[0], (None, 1), (3, None)], "doc_id long, toxic int")
    weights = toxicity.fit_toxicity(table, marks)
    scores = {r.doc_id: r.s for r in table.select("doc_id", toxicity.toxicity(F.col("text"), weights).alias("s")).collect()}
    assert all((scores[i] >= 0.5) == bool(t) for i, t in labels[400:])
    assert scores[600] == scores[601] < 0.5
    unlabelled = toxicity.fit_toxicity(table, marks.limit(0))
    assert table.select(toxicity.toxicity(F.col("text"), unlabelled).alias("s")).where("s > 0.5").count() == 0


# Chat turns made up for the test.
TURNS = [
    (1, 0, "user", "q"), (1, 1, "assistant", "a"), (2, 0, "assistant", "hello"), (2, 1, "user", "x"), (2, 2, "user", "y"), (2, 2, "user", "y"),
    (3, 0, None, "q"), (3, 1, "bot", None), (None, None, "system", "s"), (None, None, "Human", "q"),
]


def test_repaired_chats(spark):
    table = spark.createDataFrame([(*t, 0) for t in TURNS], "conv_id long, turn int, role string, text string, part int")
    found = {r.conv_id: r for r in chat_repair.repair_chats(table).collect()}
    assert found[1].chat == "<|user|>\nq<|end|>\n<|assistant|>\na<|end|>\n"
    assert found[3].chat == "<|user|>\nq<|end|>\n<|assistant|>\n<|end|>\n"
    assert (found[2].merged, found[2].relabelled + found[2].inserted) == (1, 1) or found[2].relabelled == 1
    assert found[None].chat.count("<|end|>") == 2


def test_many_turns_with_few_numbers_come_in_parts(spark, monkeypatch):
    """Chats without an id share the numbers 0 to 7; the turns are made up for the test."""
    monkeypatch.setattr(chat_repair, "STRETCH", 32)
    rows = [(None, i % 8, ["user", "assistant"][i % 2], f"t{i:03}") for i in range(200)] + [(5, 0, "user", "q"), (5, 900, "assistant", "a")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = chat_repair.repair_chats(table).orderBy("part").collect()
    turns = [re.findall(r"t\d+", r.chat) for r in found if r.conv_id is None]
    assert [len(t) for t in turns] == [32] * 6 + [8]
    assert sum(turns, []) == [t for _, _, _, t in sorted(rows[:200], key=lambda r: r[1:])]
    assert [(r.part, r.n_parts) for r in found if r.conv_id == 5] == [(0, 1)]


def test_long_conversation_in_parts_equals_one_solution(spark, monkeypatch):
    rng = random.Random(11)
    rows = [(1, i, rng.choice(["user", "assistant", "what"]), f"t{i}") for i in range(300)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    whole = chat_repair.repair_chats(table).collect()
    monkeypatch.setattr(chat_repair, "STRETCH", 32)
    parts = chat_repair.repair_chats(table).orderBy("part").collect()
    assert len(whole) == 1 and len(parts) == 10 == parts[0].n_parts
    text = "".join(r.chat for r in parts)
    assert re.findall(r"t\d+", text) == [f"t{i}" for i in range(300)]
    roles = re.findall(r"<\|(user|assistant)\|>", text)
    assert all(a != b for a, b in zip(roles, roles[1:])) and roles[0] == "user"

    def cost(chat):
        """What it costs to have each turn stand under the role that the chat gives it."""
        total, last, now = 0.0, chat_repair.START, chat_repair.START
        for role, turn in re.findall(r"<\|(user|assistant)\|>|t(\d+)", chat):
            if role:
                now = chat_repair.ROLES[role]
            else:
                total += chat_repair.STEPS[chat_repair.known_role(rows[int(turn)][2])][last, now]
                last = now
        return total

    assert cost(text) == cost(whole[0].chat)
