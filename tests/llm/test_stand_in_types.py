"""Stand-ins of values that have few forms, or a form that must hold; all personal data here is made up for the test."""

import re

from pyspark.sql import functions as F

from framepress.llm import surrogates


def replaced(spark, texts):
    rows = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, _id int")
    return [r for r in surrogates.replace_personal_data(rows, "key").orderBy("doc_id").collect()]


def valid_account(value):
    moved = value.replace(" ", "")[4:] + value[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def test_types_and_checks_hold(spark):
    secret = "0123456789abcdef" * 13
    texts = [
        'password="******" and token: "------"', "call 612 34 56 78 now", f"key {secret} end", "pay to DE44 5001 0517 5407 3249 31 soon",
        "Mr Παπαδόπουλος and Παπαδόπουλος", "at 1718035200123 it began", "card 4111 1111 1111 1111", None, 'api_key = "' + "z9" * 400 + '"',
    ]
    found = replaced(spark, texts)
    text = [r.text for r in found]
    assert [r._id for r in found] == [5] * len(texts)
    assert re.fullmatch(r'password="[a-z]{6}" and token: "[a-z]{6}"', text[0])
    assert re.fullmatch(r"call \d{3} \d\d \d\d \d\d now", text[1]) and text[1] != texts[1]
    assert re.fullmatch(r"key [0-9a-f]{208} end", text[2]) and text[2] != texts[2]
    account = re.fullmatch(r"pay to (DE\d\d(?: \d{4}){4} \d\d) soon", text[3])[1]
    assert valid_account(account) and account not in texts[3]
    name = re.fullmatch(r"Mr ([Ͱ-Ͽ]+) and ([Ͱ-Ͽ]+)", text[4])
    assert name[1] == name[2] != "Παπαδόπουλος"
    assert text[5] == texts[5] and found[5].n_replaced == 0
    assert re.fullmatch(r"card \d{4}( \d{4}){3}", text[6]) and text[6] != texts[6] and text[7] is None
    assert re.fullmatch(r'api_key = "[a-z0-9]{800}"', text[8]) and "z9z9" not in text[8]


def test_more_values_than_a_short_form_has(spark):
    texts = [f'passwd="-----{i}"' for i in range(10)]
    text = [r.text for r in replaced(spark, texts)]
    assert len(set(text)) == 10 and not set(text) & set(texts)


def test_each_draw_of_a_secret_is_another(spark):
    draws = spark.range(12).select(surrogates.stand_in(F.lit("***"), "k", F.col("id").cast("int")).alias("s"))
    assert len({r.s for r in draws.collect()}) == 12
