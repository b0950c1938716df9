"""Personal data replaced by keyed stand-ins of the same type and form.

Every e-mail address, IP address, card or account number, phone number, secret
and titled name is replaced by another value of its kind: digits stay digits,
letters keep their case and script, separators stay, and names keep their title
and gender. Where a document names someone with a title, bare mentions of the same
name words in it are replaced too. A value always gets the same stand-in, so mentions still agree with
each other; without the key it cannot be found again.

Stand-ins are drawn for units: a value as a whole, but a titled name word by word, so
that a surname has one stand-in whatever stands before it. Two units could draw the
same stand-in, or one that is a real value elsewhere in the corpus. All distinct units
are therefore checked against each other, and those that clash draw again until none
does; names get longer with each draw, so they never run out. Only these exceptions are joined
to the documents; all other stand-ins are computed where the text lies.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framepress.llm.common import settled, small_side

EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+@[\p{L}\p{N}-]{1,63}+(?:\.[\p{L}\p{N}-]{1,63}+)+"
SECRET = r"\b[0-9a-fA-F]{32,}+\b"
IP = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d.]?\d)"
IBAN = r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b"
# Not a time stamp in milliseconds: 13 digits in a row from 1 on.
CARD = r"(?<![\d+])(?!1\d{12}(?!\d))\d(?:[ -]?\d){12,18}(?!\d)"
# With a country code; (555) 555-1234; 555 555 1234; 06 12 34 56 78; 612 34 56 78; 8 (495) 123-45-67; 020 7946 0958 or 0171/1234567.
PHONE = r"(?<![\d\p{L}])(?:" + "|".join([
    r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}",
    r"(?:1[ .-])?\(\d{3}\) ?\d{3}[ .-]\d{4}",
    r"(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}",
    r"\d{3}[.-]\d{2}[.-]\d{4}",
    r"0\d(?:[ .-]\d{2}){4}",
    r"[679]\d{2}(?: \d{2}){3}",
    r"8[ -]?\(?\d{3}\)?[ -]\d{3}[ -]\d{2}[ -]\d{2}",
    r"(?:\(0\d{1,4}\) ?|0\d{2,4}[ /-])\d{3,4}[ -]?\d{2,5}(?:[ -]\d{2,5})?",
]) + r")(?!\d)"
# What a secret is assigned to, up to its first character, and secrets: anything in quotes, or a bare run with a digit.
SECRET_KEY = r"(?=[aApPsStT])(?i:token|secret|passw(?:or)?d|passphrase|pwd|(?:api|access|private|auth|secret)[_-]?key)[\"']?\s?(?::=|=>|=|:)\s?"
KEYED = SECRET_KEY + r"(?:\"[^\s\"]{6,}+(?=\")|'[^\s']{6,}+(?=')|(?=[^\s\d]{0,64}\d)[\w+/.~=-]{8,}+)"
# Titles that go before a name, by the gender they state.
FEMALE = r"Mrs\.?|Ms\.?|Miss|Madam|Lady|Dame|Frau|Mme\.?|Mlle\.?|Madame|Mademoiselle|Sra\.?|Srta\.?|Señora|Señorita|Doña|Dra\.|Doctora|Profesora|г-жа|госпожа|Госпожа"
MALE = r"Mr\.?|Mister|Sir|Lord|Herrn?|Monsieur|Sr\.?|Señor|г-н|господин|Господин"
NEUTRAL = r"Dr\.?|Doctor|Doktor|Docteur|Prof\.?|Professor|Professeur|Profesor|Mx\.?|Rev\.?|Reverend|Capt\.?|Captain|Sgt\.?|Lt\.?|Col\.|Gen\.|доктор|Доктор|профессор|Профессор"
TITLE = f"{FEMALE}|{MALE}|{NEUTRAL}"
WORD = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}+(?:\p{Lu}\p{Ll}+)*(?:-\p{Lu}\p{Ll}+)*"
NAME = rf"(?<![\p{{L}}\p{{N}}])(?:(?:{TITLE}) )+(?:\p{{Lu}}\. ){{0,3}}(?:(?:von|van|der|den|de|del|la|du|di|da|zu) ){{0,3}}{WORD}(?: (?:\p{{Lu}}\. )?{WORD}){{0,2}}"
TITLES = rf"^(?:(?:{TITLE}) )+"
ANY = "|".join([KEYED, EMAIL, SECRET, IP, IBAN, CARD, PHONE, NAME])

# Letters that stand-ins are made of, by script, syllables for names, and the endings that mark a woman's or a man's given name.
ALPHABETS = {"Latin": "abcdefghijklmnopqrstuvwxyz", "Cyrillic": "абвгдежзиклмнопрстуфхцчшэюя", "Greek": "αβγδεζηθικλμνξοπρστυφχψω"}
SYLLABLES = {
    "Latin": ("ba be da do fa ga ka la lo ma mi na ne ra ro sa".split(), ["lia", "nna"], ["rik", "ton"]),
    "Cyrillic": ("ба бе да до фа га ка ла ло ма ми на не ра ро са".split(), ["лия", "нна"], ["рик", "тон"]),
    "Greek": ("βα βε δα δο φα γα κα λα λο μα μι να νε ρα ρο σα".split(), ["λια", "ννα"], ["ρικ", "τον"]),
}
ENDINGS = "(?:" + "|".join(e for _, female, male in SYLLABLES.values() for e in female + male) + ")$"
# Goes before a name word where it is a unit; no other unit starts like this.
NAME_UNIT = "name "
# From this draw on, stand-ins get longer: short ones may all be taken.
LONGER = 4


def _byte(digest: Column, place: Column) -> Column:
    """A number from 0 to 255 for a place in a value, read round and round from the value's digest."""
    return F.conv(F.substring(digest, (place * 2) % 62 + 1, F.lit(2)), 16, 10).cast("int")


def _by_script(text: Column, made: Callable[[str], Column]) -> Column:
    """What ``made`` gives for the script of ``text``; Latin where it is none of the others."""
    chosen = F.when(text.rlike(r"\p{IsCyrillic}"), made("Cyrillic")).when(text.rlike(r"\p{IsGreek}"), made("Greek"))
    return chosen.otherwise(made("Latin"))


def _same_form(value: Column, digest: Column, latin: str = ALPHABETS["Latin"]) -> Column:
    """``value`` with every digit and letter replaced by another of its sort; all else stays."""
    characters = F.filter(F.split(value, ""), lambda c: c != "")
    pick = lambda alphabet, i: F.substring(F.lit(alphabet), _byte(digest, i) % len(alphabet) + 1, F.lit(1))
    letter = lambda c, i: _by_script(c, lambda script: pick(latin if script == "Latin" else ALPHABETS[script], i))
    one = lambda c, i: (
        F.when(c.rlike(r"^\d$"), pick("0123456789", i)).when(c.rlike(r"^\p{Lu}$"), F.upper(letter(c, i))).when(c.rlike(r"^\p{L}$"), letter(c, i)).otherwise(c)
    )
    return F.array_join(F.transform(characters, one), "")


def _name_stem(word: Column, digest: Column, draw: Column) -> Column:
    """A made-up surname in the script of ``word``, of four syllables and one more for each further draw."""

    def built(script: str) -> Column:
        table = F.array(*[F.lit(s) for s in SYLLABLES[script][0]])
        return F.array_join(F.transform(F.sequence(F.lit(0), draw + 3), lambda k: F.get(table, _byte(digest, k) % 16)), "")

    return F.initcap(_by_script(word, built))


def _account(value: Column, digest: Column) -> Column:
    """An account number of the same country, with the two check digits that fit it."""
    country, rest = F.substring(value, 1, 2), _same_form(F.substr(value, F.lit(5)), digest)
    characters = F.filter(F.split(F.concat(rest, country, F.lit("00")), ""), lambda c: c.rlike("[0-9A-Z]"))
    # Letters count as two digits, from A = 10 on.
    step = lambda rest, c: F.when(c.rlike("[0-9]"), rest * 10 + c.cast("int")).otherwise(rest * 100 + F.ascii(c) - 55) % 97
    return F.concat(country, F.lpad((98 - F.aggregate(characters, F.lit(0), step)).cast("string"), 2, "0"), rest)


def stand_in(unit: Column, key: str, draw: Column) -> Column:
    """The stand-in of a unit; ``draw`` is 0, or higher after clashes."""
    digest = F.sha2(F.concat_ws("\x1f", F.lit(key), draw.cast("string"), unit), 256)
    octets = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: _byte(digest, i).cast("string")), ".")
    top_level = F.regexp_extract(unit, r"\.[^.]+$", 0)
    stem = F.substr(unit, F.lit(1), F.length(unit) - F.length(top_level))
    more = lambda digits: F.substr(F.translate(digest, *digits), F.lit(1), F.greatest(draw - (LONGER - 1), F.lit(0)))
    letters, numbers = more(("0123456789", "ghijklmnop")), more(("abcdef", "012345"))
    # A value without any letter or digit, such as a masked one, gets letters.
    plain = F.when(unit.rlike(r"[\p{L}\p{N}]"), unit).otherwise(F.regexp_replace(unit, "(?s).", "x"))
    return (
        F.when(unit.startswith(NAME_UNIT), F.concat(F.lit(NAME_UNIT), _name_stem(unit, digest, draw)))
        .when(unit.contains("@"), F.concat(letters, _same_form(stem, digest), top_level))
        .when(unit.rlike(rf"^(?:{IP})$"), octets)
        .when(unit.rlike(rf"^(?:{SECRET})$"), F.concat(_same_form(unit, digest, "abcdef"), numbers))
        .when(unit.rlike(rf"^(?:{IBAN})$"), _account(unit, digest))
        .otherwise(F.concat(_same_form(plain, digest), F.when(plain.rlike(r"\p{L}"), letters).otherwise(numbers)))
    )


def _name_words(value: Column) -> Column:
    """The words after the title of a titled name."""
    return F.split(F.regexp_replace(value, TITLES, ""), " ")


def _is_name(word: Column) -> Column:
    """Whether a word of a titled name is a name, not an initial or a particle."""
    return word.rlike(rf"^{WORD}$")


def _key_part(value: Column) -> Column:
    """What stands before the secret in a value found by its key; empty for others."""
    return F.regexp_extract(value, rf"^{SECRET_KEY}[\"']?", 0)


def units(value: Column) -> Column:
    """What of a detected value gets stand-ins of its own."""
    names = F.transform(F.filter(_name_words(value), _is_name), lambda w: F.concat(F.lit(NAME_UNIT), w))
    return F.when(value.rlike(TITLES), names).otherwise(F.array(F.substr(value, F.length(_key_part(value)) + 1)))


def _new_name(value: Column, key: str, swap: Callable[[Column], Column]) -> Column:
    """The new words of a titled name; given names end as the title's gender asks."""
    words = _name_words(value)

    def word(w: Column, i: Column) -> Column:
        pick = _byte(F.sha2(F.concat_ws("\x1f", F.lit(key), w), 256), F.lit(0)) % 2

        def ending(script: str) -> Column:
            _, female, male = SYLLABLES[script]
            of = lambda ends: F.get(F.array(*[F.lit(e) for e in ends]), pick)
            stated = lambda titles: F.regexp_extract(value, TITLES, 0).rlike(rf"(?:^| )(?:{titles}) ")
            return F.when(stated(FEMALE), of(female)).when(stated(MALE), of(male)).otherwise(F.lit(""))

        given = _by_script(w, ending)
        stem = F.substr(swap(F.concat(F.lit(NAME_UNIT), w)), F.lit(len(NAME_UNIT) + 1))
        name = F.concat(stem, F.when(i < F.size(words) - 1, given).otherwise(F.lit("")))
        initial = _same_form(w, F.sha2(F.concat_ws("\x1f", F.lit(key), w), 256))
        return F.when(_is_name(w), name).when(w.endswith("."), initial).otherwise(w)

    return F.transform(words, word)


def _replaced(value: Column, key: str, swap: Callable[[Column], Column]) -> Column:
    """A detected value with each unit replaced by what ``swap`` gives for it."""
    name = F.concat(F.regexp_extract(value, TITLES, 0), F.array_join(_new_name(value, key, swap), " "))
    before = _key_part(value)
    return F.when(value.rlike(TITLES), name).otherwise(F.concat(before, swap(F.substr(value, F.length(before) + 1))))


def _known_names(found: Column, key: str, swap: Callable[[Column], Column]) -> Column:
    """``old`` and ``new`` of each name word in the titled names among ``found``."""
    pairs = lambda v: F.zip_with(_name_words(v), _new_name(v, key, swap), lambda old, new: F.struct(old.alias("old"), new.alias("new")))
    return F.filter(F.flatten(F.transform(F.filter(found, lambda v: v.rlike(TITLES)), pairs)), lambda p: _is_name(p["old"]))


def clashing_draws(values: DataFrame, key: str) -> DataFrame:
    """``value`` and ``replacement`` of the units whose first stand-in is not theirs alone.

    ``values`` holds every distinct unit. In each round the units whose stand-in
    equals a real one, or that of a unit before them, draw once more. A real name
    counts without its ending too, as given names get one behind their stand-in.
    """
    bare = F.when(F.col("value").startswith(NAME_UNIT), F.regexp_replace("value", ENDINGS, "")).otherwise(F.col("value"))
    real_units = values.select(F.explode(F.array("value", bare)).alias("replacement"))
    book = settled(values.select("value", F.lit(0).alias("draw"), stand_in(F.col("value"), key, F.lit(0)).alias("replacement")), "stand-ins")
    while True:
        owner = book.groupBy("replacement").agg(F.min("value").alias("owner"), F.count(F.lit(1)).alias("n")).where("n > 1")
        taken = book.join(owner, "replacement").where("value <> owner").select("value")
        real = book.join(real_units, "replacement", "left_semi").select("value")
        clashing = settled(taken.unionByName(real).distinct(), "clashing-stand-ins")
        if clashing.isEmpty():
            return book.where("draw > 0").select("value", "replacement")
        again = F.col("clash").isNotNull()
        book = book.join(clashing.withColumn("clash", F.lit(True)), "value", "left").withColumn("draw", F.col("draw") + F.when(again, 1).otherwise(0))
        redrawn = F.when(again, stand_in(F.col("value"), key, F.col("draw"))).otherwise(F.col("replacement"))
        book = settled(book.select("value", "draw", redrawn.alias("replacement")), "stand-ins")


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with stand-ins in ``text`` and their number in ``n_replaced``.

    Null texts stay null and count 0. All columns pass through, but for one named
    ``n_replaced``. Names that no title goes before anywhere in the document stay. Repeated rows and ids are treated alike; a null ``doc_id`` is
    an id like any other here.
    """
    found = F.regexp_extract_all("text", F.lit(ANY), F.lit(0))
    mentions = settled(docs.select("doc_id", F.explode(F.array_distinct(found)).alias("value")), "personal-data")
    mentions = mentions.select("doc_id", F.explode(units(F.col("value"))).alias("value"))
    values = settled(mentions.select("value").distinct(), "distinct-personal-data")
    exceptions = settled(clashing_draws(values, key), "stand-in-exceptions")
    per_doc = (
        mentions.join(small_side(exceptions), "value")
        .groupBy("doc_id")
        .agg(F.map_from_entries(F.collect_set(F.struct("value", "replacement"))).alias("_other"))
        .select(F.col("doc_id").alias("_stand_in_doc"), "_other")
    )
    per_doc = settled(per_doc, "stand-in-exceptions-by-document")
    swap = lambda unit: F.coalesce(F.try_element_at("_other", unit), stand_in(unit, key, F.lit(0)))
    bare = F.array_join(F.sort_array(F.array_distinct("_names.old"), asc=False), "|")
    pattern = F.when(F.size("_names") > 0, F.concat(F.lit(ANY + r"|(?<![\p{L}\p{N}])(?:"), bare, F.lit(r")(?![\p{L}\p{N}])"))).otherwise(F.lit(ANY))
    known = lambda v: F.get(F.filter("_names", lambda p: p["old"] == v), F.lit(0))["new"]
    replaced = F.transform("_found", lambda v: F.coalesce(known(v), _replaced(v, key, swap)))
    rebuilt = F.zip_with(F.split("text", F.col("_pattern"), -1), F.concat(replaced, F.array(F.lit(""))), lambda kept, new: F.concat(kept, new))
    return (
        docs.drop("n_replaced", "_found", "_names", "_pattern")
        .join(small_side(per_doc), F.col("doc_id").eqNullSafe(F.col("_stand_in_doc")), "left")
        .withColumn("_found", found)
        .withColumn("_names", _known_names(F.col("_found"), key, swap))
        .withColumn("_pattern", pattern)
        .withColumn("_found", F.when(F.size("_names") > 0, F.regexp_extract_all("text", F.col("_pattern"), F.lit(0))).otherwise(F.col("_found")))
        .withColumn("n_replaced", F.coalesce(F.size("_found"), F.lit(0)))
        .withColumn("text", F.when(F.col("n_replaced") > 0, F.array_join(rebuilt, "")).otherwise(F.col("text")))
        .drop("_found", "_names", "_pattern", "_stand_in_doc", "_other")
    )
