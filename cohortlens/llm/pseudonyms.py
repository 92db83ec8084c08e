"""Format-preserving pseudonyms for personal data in texts.

Card numbers, phone numbers, IPv4 addresses and dates that prove valid are exchanged for other
valid values of the same format by a keyed Feistel permutation: the same value gets the same
pseudonym in every document, two values never share one, and the key holder can reverse it.
The name in a mail address gives way to a keyed hash. All of it is Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.sources.tables import read_table

MAIL = r"[A-Za-z0-9._%+\-]++@[A-Za-z0-9\-]++(?:\.[A-Za-z0-9\-]++)+"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
PHONE = r"(?<![\d+])(?:\+\d{1,3}[ .\-]?)?(?:\(\d{3}\)[ .\-]?|\d{3}[ .\-])\d{3}[ .\-]\d{4}(?!\d)"
DATE = r"(?<![\d\-])\d{4}-\d{2}-\d{2}(?![\d\-])|(?<![\d./])(?:\d{2}\.\d{2}\.|\d{2}/\d{2}/)\d{4}(?!\d)"
CARD = (r"(?<![\d\-])(?:\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4} \d{6} \d{5}|\d{4}-\d{6}-\d{5})"
        r"(?!-?\d)")

ROUNDS = 10
FIRST_DAY, DAYS = "1900-01-01", (17, 4297)  # 17 x 4297 days end with 2099


def permuted(left: Column, right: Column, sizes: tuple[Column, Column], key: str, kind: str) -> Column:
    """A keyed permutation of the pairs below ``sizes``, as a struct of two whole numbers."""
    def turn(state: Column, step: Column) -> Column:
        word = F.concat_ws("|", F.lit(key), F.lit(kind), step.cast("string"), state["b"].cast("string"),
                           state["size_a"].cast("string"), state["size_b"].cast("string"))
        shift = F.conv(F.substring(F.sha2(word, 256), 1, 15), 16, 10).cast("bigint")
        return F.struct(state["b"].alias("a"), ((state["a"] + shift % state["size_a"]) % state["size_a"]).alias("b"),
                        state["size_b"].alias("size_a"), state["size_a"].alias("size_b"))

    start = F.struct(left.cast("bigint").alias("a"), right.cast("bigint").alias("b"),
                     sizes[0].cast("bigint").alias("size_a"), sizes[1].cast("bigint").alias("size_b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """Another string of as many digits, up to 36 of them."""
    length = F.length(digits)
    half = F.floor(length / 2).cast("int")
    left, right = F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, length - half)
    size = lambda text: F.pow(F.lit(10), F.length(text)).cast("bigint")
    out = permuted(left, right, (size(left), size(right)), key, kind)
    return F.concat(F.lpad(out["a"].cast("string"), half, "0"), F.lpad(out["b"].cast("string"), length - half, "0"))


def _in_format(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in turn."""
    return F.array_join(F.transform(F.split(value, ""), lambda c, i: F.when(
        c.rlike(r"\d"), F.substring(digits, F.length(_digits(F.substring(value, F.lit(1), i + 1))), F.lit(1))).otherwise(c)), "")


def _card(value: Column, key: str) -> Column:
    digits = _digits(value)
    body = permuted_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card")
    check = F.filter(F.array(*[F.lit(str(d)) for d in range(10)]), lambda d: F.call_function("luhn_check", F.concat(body, d)))
    return F.when(F.call_function("luhn_check", digits), _in_format(value, F.concat(body, check[0])))


def _phone(value: Column, key: str) -> Column:
    digits = _digits(value)
    country = F.length(digits) - 10
    own = permuted_digits(F.substring(digits, country + 1, F.lit(10)), key, "phone")
    return _in_format(value, F.concat(F.substring(digits, F.lit(1), country), own))


def _address(value: Column, key: str) -> Column:
    part = F.transform(F.split(value, r"\."), lambda x: x.cast("int"))
    out = permuted(part[0] * 256 + part[1], part[2] * 256 + part[3], (F.lit(65536), F.lit(65536)), key, "address")
    new = F.concat_ws(".", *[f(out[c]).cast("string") for c in "ab" for f in (lambda x: F.floor(x / 256), lambda x: x % 256)])
    return F.when(F.forall(part, lambda x: x < 256), new)


def _date(value: Column, key: str) -> Column:
    mark = F.substring(value, 3, 1)
    iso = mark.rlike(r"\d")
    day = F.when(iso, F.try_to_timestamp(value, F.lit("yyyy-MM-dd"))).otherwise(
        F.try_to_timestamp(F.translate(value, "/", "."), F.lit("dd.MM.yyyy"))).cast("date")
    number = F.datediff(day, F.lit(FIRST_DAY).cast("date"))
    out = permuted(F.floor(number / DAYS[1]), number % DAYS[1], (F.lit(DAYS[0]), F.lit(DAYS[1])), key, "date")
    new = F.date_add(F.lit(FIRST_DAY).cast("date"), (out["a"] * DAYS[1] + out["b"]).cast("int"))
    text = F.when(iso, F.date_format(new, "yyyy-MM-dd")).otherwise(
        F.regexp_replace(F.date_format(new, "dd.MM.yyyy"), F.lit(r"\."), mark))
    return F.when((number >= 0) & (number < DAYS[0] * DAYS[1]), text)


def _mail(value: Column, key: str) -> Column:
    name = F.substring(F.sha2(F.concat(F.lit(f"{key}|mail|"), F.lower(value)), 256), 1, 16)
    return F.concat(F.lit("p"), name, F.lit("@"), F.substring_index(value, "@", -1))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of a value that matches one of the patterns; invalid values stay as they are."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    return F.coalesce(F.when(value.contains("@"), _mail(value, key)).when(whole(ADDRESS), _address(value, key))
                      .when(whole(DATE), _date(value, key)).when(whole(PHONE), _phone(value, key))
                      .otherwise(_card(value, key)), value)


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` exchanged, and n_replaced, the number of values changed.

    ``key`` decides the pseudonyms; keep it secret. Numbers that fail their check (Luhn digit,
    octets up to 255, calendar) stay. Dates count from 1900 to 2099, written year-month-day or
    day.month.year. A null text stays null, with 0 values; other columns are untouched.
    """
    pattern = "|".join(f"(?:{p})" for p in (MAIL, ADDRESS, DATE, PHONE, CARD))
    found = docs.withColumn("_hits", F.when(F.col("text").rlike("[0-9@]"), F.regexp_extract_all("text", F.lit(pattern), F.lit(0))))
    some = F.size("_hits") > 0
    new = found.withColumn("_new", F.when(some, F.transform("_hits", lambda value: pseudonym(value, key))))
    pieces = F.zip_with(F.split("text", pattern, -1), "_new", lambda gap, value: F.concat(gap, F.coalesce(value, F.lit(""))))
    changed = F.size(F.filter(F.zip_with("_hits", "_new", lambda a, b: a != b), lambda x: x))
    return new.withColumns({"text": F.when(some, F.array_join(pieces, "")).otherwise(F.col("text")),
                            "n_replaced": F.when(some, changed).otherwise(0)}).drop("_hits", "_new")


def private_texts(spark: SparkSession, tables_dir: str, key: str = "change-me") -> DataFrame:
    """The whole ``documents`` table with personal data exchanged for pseudonyms."""
    return pseudonymise(read_table(spark, tables_dir, "documents").select("doc_id", "text"), key)
