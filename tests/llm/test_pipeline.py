"""Stages of the corpus pipeline on documents with missing and repeated ids."""

import random

import corpus_pipeline

ITEM = "what is the largest planet that circles the sun and how many moons does it have"


def test_only_leaking_documents_go(spark, scratch):
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(None, f"so {ITEM}"), (None, "clean"), (None, None), (7, ITEM), (7, "also clean"), (8, "clean")]
    kept = corpus_pipeline.drop_leaks(spark, spark.createDataFrame(rows, "doc_id long, text string"), scratch)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[i] for i in (1, 2, 4, 5)], key=str)


def test_one_row_of_each_group_of_copies_stays(spark, scratch):
    a, b, c = (" ".join(f"{x}{i}" for i in range(30)) for x in "abc")
    rows = [(9, a), (3, a), (3, a), (3, b), (None, b), (None, c), (None, c), (None, None), (None, "")]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), scratch)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(3, a), (3, b), (None, c), (None, None), (None, "")], key=str)


def test_all_stages_run_over_a_folder(spark, scratch):
    rng = random.Random(4)
    prose = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60))
    vile = [f"{prose()} you utter scumbag {prose()}" for _ in range(40)]
    clean = [prose() for _ in range(60)]
    texts = vile + clean + [clean[0] + " end", f"{prose()} {ITEM}", None, ""]
    rows = [(i, t, "en", "ab"[i % 2], len(t or ""), 7) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, mix int").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i < 40)) for i in range(100)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = {}
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.settled(stage(spark, docs, scratch), name)
        kept[name] = [r.doc_id for r in docs.collect()]
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "mix"] and {r.mix for r in docs.collect()} == {7}
    assert set(kept["toxicity"]) == set(range(40, 104))
    assert set(kept["near_copies"]) == set(range(40, 104)) - {100} and len(kept["near_copies"]) == 63
    assert set(kept["benchmark_leaks"]) == set(kept["near_copies"]) - {101}
    assert set(kept["source_mix"]) <= set(kept["benchmark_leaks"]) and len(kept["source_mix"]) > 60
    files = corpus_pipeline.run(spark, scratch)
    found = files.orderBy("start").collect()
    assert [r.start for r in found] == [sum(x.n_tokens for x in found[:i]) for i in range(len(found))]
    assert sorted(r.doc_id for r in found) == sorted(kept["source_mix"])
