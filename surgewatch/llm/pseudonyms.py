"""Format-preserving pseudonyms for personal data.

Card and phone numbers, IP addresses, dates and e-mail addresses are replaced
by others of the same format, by a keyed permutation: equal values get equal
pseudonyms in every document, different values different ones, and without the
key none can be traced back. The permutation is a Feistel network over the
symbols of a value: in each round one half moves every symbol of the other
within its own kind (digits, small letters, capitals, bytes).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surgewatch.llm.matches import length_read, split_at_matches
from surgewatch.llm.tables import DOC, packed, read_columns, unpacked

ROUNDS = 6  # even, so that both halves end where they began
KEY = "replace this key by a secret of your own"
FIRST_DAY = "1900-01-01"  # dates move within the 65,536 days from here

BEFORE, AFTER = r"(?<![\p{L}\p{N}])", r"(?![\p{L}\p{N}])"
EMAIL = r"[\p{L}\p{N}][\p{L}\p{N}._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
ADDRESS = r"(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?!\.?[0-9])"
DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4}|[0-9]{2}\.[0-9]{2}\.[0-9]{4}"
PHONE = r"\+[0-9]{1,3}(?:[ .-]?\(?[0-9]{2,4}\)?){2,4}"
CARD = r"[3-6][0-9]{3}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7}"
ANY = rf"{BEFORE}(?:{EMAIL}|{ADDRESS}|{DATE}|{PHONE}|{CARD}){AFTER}"
#: Cheap test that every text with a match passes.
HINT = r"@|[0-9][0-9 .()/-]{5,}[0-9]"


def moved_character(c: Column, by: Column) -> Column:
    code = F.ascii(c)
    within = lambda first, size: F.char(F.lit(first) + (code - first + by) % size)
    return (
        F.when(c.between("0", "9"), within(48, 10)).when(c.between("a", "z"), within(97, 26)).when(c.between("A", "Z"), within(65, 26)).otherwise(c)
    )


def moved_byte(b: Column, by: Column) -> Column:
    return ((b.cast("int") + by) % 256).cast("string")


def permuted(symbols: Column, key: str, move: Callable[[Column, Column], Column]) -> Column:
    """Keyed permutation of an array of symbols."""
    half = F.floor(F.size(symbols) / 2).cast("int")
    start = F.struct(F.slice(symbols, 1, half).alias("left"), F.slice(symbols, half + 1, F.size(symbols)).alias("right"))

    def step(state: Column, i: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), i, F.array_join(state["right"], ",")), 256)
        by = lambda at: F.conv(F.substring(digest, at * 4 % 61 + 1, F.lit(4)), 16, 10).cast("int")
        return F.struct(state["right"].alias("left"), F.transform(state["left"], lambda s, at: move(s, by(at))).alias("right"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda s: F.concat(s["left"], s["right"]))


def permuted_text(text: Column, key: str) -> Column:
    return F.array_join(permuted(F.split(text, ""), key, moved_character), "")


def digits_of(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def in_notation(number: Column, digits: Column) -> Column:
    """`number` with its digits replaced in order; all other signs stay."""
    start = F.struct(F.lit(1).alias("next"), F.lit("").alias("text"))

    def add(state: Column, sign: Column) -> Column:
        digit = sign.between("0", "9")
        text = F.concat(state["text"], F.when(digit, F.substring(digits, state["next"], F.lit(1))).otherwise(sign))
        return F.struct((state["next"] + F.when(digit, 1).otherwise(0)).alias("next"), text.alias("text"))

    return F.aggregate(F.split(number, ""), start, add, lambda state: state["text"])


def luhn_sum(digits: Column) -> Column:
    """Sum of a number's digits, every second from the right doubled."""

    def add(total: Column, d: Column, i: Column) -> Column:
        twice = d.cast("int") * 2
        return total + F.when(i % 2 == 0, d.cast("int")).otherwise(twice - F.when(twice > 9, 9).otherwise(0))

    numbered = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.struct(d.alias("d"), i.alias("i")))
    return F.aggregate(numbered, F.lit(0), lambda total, x: add(total, x["d"], x["i"]))


def card_pseudonym(card: Column, key: str) -> Column:
    """Another valid number, the same in every notation: the first digit stays,
    the last one is its check digit. Null for a number that isn't valid itself."""
    digits = digits_of(card)
    body = F.concat(F.substring(digits, 1, 1), permuted_text(F.substring(digits, F.lit(2), F.length(digits) - 2), key))
    check = (10 - luhn_sum(F.concat(body, F.lit("0"))) % 10) % 10
    return F.when(luhn_sum(digits) % 10 == 0, in_notation(card, F.concat(body, check.cast("string"))))


def phone_pseudonym(phone: Column, key: str) -> Column:
    """Another number in the same part of the world: the first digit stays."""
    digits = digits_of(phone)
    return in_notation(phone, F.concat(F.substring(digits, 1, 1), permuted_text(F.substring(digits, F.lit(2), F.length(digits)), key)))


def date_pseudonym(date: Column, key: str) -> Column:
    """Another date in the same notation. Null for a date that doesn't exist or
    lies outside the range of days."""
    separator = F.regexp_extract(date, "[^0-9]", 0)

    def as_format(form: str) -> Column:
        day = F.date_diff(F.try_to_date(date, form), F.lit(FIRST_DAY).cast("date"))
        parts = F.array(F.floor(day / 256).cast("string"), (day % 256).cast("string"))
        new = permuted(parts, key, moved_byte)
        other = F.date_add(F.lit(FIRST_DAY).cast("date"), (new[0].cast("int") * 256 + new[1].cast("int")))
        return F.when(day.between(0, 65_535), F.date_format(other, form))

    return F.when(separator == "-", as_format("yyyy-MM-dd")).when(separator == "/", as_format("dd/MM/yyyy")).otherwise(as_format("dd.MM.yyyy"))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of a match, or null if the match fails its validation."""
    is_a = lambda pattern: value.rlike(f"^(?:{pattern})$")
    local, domain = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    return (
        F.when(is_a(EMAIL), F.concat(permuted_text(local, key), F.lit("@"), domain))
        .when(is_a(ADDRESS), F.array_join(permuted(F.split(value, r"\."), key, moved_byte), "."))
        .when(is_a(DATE), date_pseudonym(value, key))
        .when(value.startswith("+"), phone_pseudonym(value, key))
        .otherwise(card_pseudonym(value, key))
    )


def replace_personal_data(docs: DataFrame, key: str = KEY) -> DataFrame:
    """Replace personal data in `text`; add `n_replaced`.

    Numbers that fail validation (check digit of cards, calendar of dates)
    stay. A null text stays null, with 0 replaced."""
    text = F.col(DOC)["text"]
    matches = F.transform(
        split_at_matches(text, ANY), lambda m: F.struct(m["gap"].alias("gap"), m["found"].alias("found"), pseudonym(m["found"], key).alias("new"))
    )
    rows = packed(docs).withColumn("matches", F.when(text.rlike(HINT), matches))
    changed = F.array_join(F.transform("matches", lambda m: F.concat(m["gap"], F.coalesce(m["new"], m["found"]))), "")
    rest = F.substring(text, length_read(F.col("matches")) + 1, F.length(text))
    count = F.size(F.filter("matches", lambda m: m["new"].isNotNull()))
    return unpacked(
        rows,
        text=F.when(F.size("matches") > 0, F.concat(changed, rest)).otherwise(text),
        n_replaced=F.when(F.col("matches").isNull(), 0).otherwise(count).cast("long"),
    )


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms."""
    return replace_personal_data(read_columns(spark, tables_dir, "documents", "doc_id", "text"))
