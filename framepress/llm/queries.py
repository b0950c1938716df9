"""The corpus operators applied to a folder of tables: ``documents``, ``pages``, ``benchmark``, ``labels``, ``conversations``.

Each function takes a session and the folder and returns one DataFrame over the
whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framepress.llm import alignment, chat_repair, exact_copies, leaks, mixing, near_copies, ranking, secret_scan, surrogates, token_store, tokenizing, toxicity, url_trust
from framepress.sources.tables import read_table

RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
HELD_OUT = "crc32(cast(cast(doc_id as string) as binary)) % 5 = 0"


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mixing.mix_sources(read_table(spark, folder, "documents")).select("doc_id", "mix.*")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from the files they were written to."""
    definition = tokenizing.read_definition(tokenizing.default_tokenizer("word_bpe_49k.json"))
    return token_store.read_tokens(spark, token_store.write_tokens(read_table(spark, folder, "documents"), definition, end_id=2))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages may be used, by address rules and by what their hosts link to."""
    return url_trust.judge_urls(read_table(spark, folder, "pages"), RULES)


def private_data_replaced(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced by stand-ins."""
    docs = read_table(spark, folder, "documents")
    return surrogates.replace_personal_data(docs, key="corpus").select("doc_id", "text", "n_replaced")


def exact_text_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have equal texts, and which of them stays."""
    return exact_copies.mark_copies(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, exactly or slightly edited."""
    return leaks.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learnt without the labels of the held-out fifth."""
    docs = read_table(spark, folder, "documents")
    weights = toxicity.fit_toxicity(docs, read_table(spark, folder, "labels").where(f"not ({HELD_OUT})"))
    scored = docs.select("doc_id", F.expr(HELD_OUT).alias("held_out"), toxicity.toxicity(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word runs, directly or through others."""
    return near_copies.linked_documents(read_table(spark, folder, "documents"), words=3, percent=90)


def repaired_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation in a legal order of turns, as chat text."""
    return chat_repair.repair_chats(read_table(spark, folder, "conversations"))


def tokens_aligned(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers cover each document, and how common their pairs are."""
    definition = tokenizing.read_definition(tokenizing.default_tokenizer("byte_bpe_50k.json"))
    with open(tokenizing.default_tokenizer("piece_bpe_32k.model"), "rb") as model:
        return alignment.align_tokens(read_table(spark, folder, "documents"), definition, model.read())


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets: numbers by form, a checksum of the plain forms, and all places."""
    words = secret_scan.common_words(tokenizing.default_tokenizer("byte_bpe_multi_50k.tiktoken"))
    found = secret_scan.find_secrets(read_table(spark, folder, "documents"), words)
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda secrets: F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    plain = F.filter("secrets", lambda s: s["kind"].isin(*secret_scan.FORMS))
    return found.select(
        "doc_id", *(number(k) for k in secret_scan.FORMS), F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans")
    )


def documents_ranked(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item, weighing rare words more."""
    return ranking.rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
