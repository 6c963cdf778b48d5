"""Format-preserving pseudonyms for personal data in texts, in Spark SQL functions alone.

Payment card, telephone and social security numbers, IP addresses and dates are replaced
by others of the same format, e-mail addresses by keyed names. A Feistel network permutes
each kind of value under a secret key: equal values get equal pseudonyms in all documents,
different values different ones. Only valid values are replaced, and the pseudonyms are
valid too: cards keep a right check digit, dates stay real days of their century.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.session import table

ROUNDS = 8
#: Made-up key for trying things out; pass your own.
DEMO_KEY = "demonstration"

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9](?:[A-Za-z0-9.-]*[A-Za-z0-9-])?\.[A-Za-z]{2,}"
ADDRESS = r"(?<![\d.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?![\d.]*\d)"
DATE = r"(?<![\d.-])(?:\d{4}-\d{2}-\d{2}|\d{2}[./]\d{2}[./]\d{4})(?![\d-])"
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
#: Four groups of four digits, the usual writing of a card number.
FOURS = r"\d{4}(?:[ -]\d{4}){3}(?!\d)"
#: A card number in a usual grouping; other numbers may stand beside it.
GROUPED = rf"(?<!\d|[^\d]-)(?:\d{{13,19}}(?!\d)|{FOURS}|\d{{4}}[ -]\d{{6}}[ -]\d{{4,5}}(?!\d)|\d{{6}}[ -]\d{{13}}(?!\d))"
_ON = rf"(?!{GROUPED})"  # no value runs on into a card number
PHONE = rf"(?<![\w+])(?:\+\d{{1,3}}[ .-]?)?(?:\(\d{{2,4}}\)[ .-]?|\d{{2,4}}[ .-]){_ON}\d{{3,4}}[ .-]?{_ON}\d{{3,4}}(?![\d-])|(?<![\w+])\+\d{{8,15}}(?!\d)"
#: Up to three digits after four groups of four: the end of a longer card number, or a code or month beside it.
_TAIL = rf"[ -](?!{EMAIL}|{ADDRESS}|{DATE}|{SOCIAL}|{PHONE})\d{{1,3}}(?!\d)"
CARD = rf"(?<!\d|[^\d]-){FOURS}{_TAIL}|{GROUPED}|(?<![\d-])\d(?:\d|[ -]{_ON}\d){{12,18}}(?![\d-])"
VALUE = "|".join((EMAIL, ADDRESS, DATE, SOCIAL, CARD, PHONE))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def permuted(number: Column, low: Column, high: Column, key: str, tweak: Column) -> Column:
    """A keyed permutation of 0 .. low * high - 1, by an alternating Feistel network.

    The number is a pair (number div high, number mod high). In turn, each half gets a
    keyed hash of the other added, modulo its own size; so every round can be undone.
    """
    def turn(halves: Column, i: Column) -> Column:
        def keyed(half: Column) -> Column:
            text = F.concat_ws("|", F.lit(key), tweak, i.cast("string"), half.cast("string"))
            return F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("long")
        even = F.struct(((halves["a"] + keyed(halves["b"])) % low).alias("a"), halves["b"].alias("b"))
        odd = F.struct(halves["a"].alias("a"), ((halves["b"] + keyed(halves["a"])) % high).alias("b"))
        return F.when(i % 2 == 0, even).otherwise(odd)

    start = F.struct(F.floor(number / high).cast("long").alias("a"), (number % high).cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda h: h["a"] * high + h["b"])


def _power(count: Column) -> Column:
    return F.rpad(F.lit("1"), (count + 1).cast("int"), F.lit("0")).cast("long")


def permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """Another string of as many digits, up to 18; the digits come as one string."""
    left = F.floor(F.length(digits) / 2)
    right = F.length(digits) - left
    number = permuted(digits.cast("long"), _power(left), _power(right), key, F.concat(F.lit(kind), F.length(digits).cast("string")))
    return F.lpad(number.cast("string"), F.length(digits), F.lit("0"))


def _check_sum(digits: Column) -> Column:
    """Luhn's sum, with the last digit counted once."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 0, digit).otherwise(F.floor(digit / 5).cast("int") + digit * 2 % 10)
    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)


def _dress(value: Column, digits: Column) -> Column:
    """The value with its digits replaced in order, everything else in place."""
    def filled(digits: Column) -> Column:
        def put(state: Column, char: Column) -> Column:
            is_digit = char.between("0", "9")
            return F.struct(F.concat(state["text"], F.when(is_digit, F.substring(digits, state["used"] + 1, F.lit(1))).otherwise(char)).alias("text"),
                            (state["used"] + is_digit.cast("int")).alias("used"))
        return F.aggregate(F.split(value, ""), F.struct(F.lit("").alias("text"), F.lit(0).alias("used")), put, lambda s: s["text"])
    return _bound(digits, filled)


def _card(value: Column, key: str) -> Column:
    """Another card number; of four groups of four and a tail, the groups alone if they are valid. Null if none is."""
    fours = F.regexp_extract(value, f"^{FOURS}", 0)
    plain = lambda number: F.regexp_replace(number, "[^0-9]", "")
    valid = lambda number: _check_sum(plain(number)) % 10 == 0
    number = F.when((fours != "") & valid(fours), fours).when(valid(value), value)
    return _bound(number, lambda n: F.concat(_card_number(n, plain(n), key), F.substring(value, F.length(n) + 1, F.length(value))))


def _card_number(value: Column, digits: Column, key: str) -> Column:
    body = permuted_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card")
    return _dress(value, _bound(body, lambda b: F.concat(b, ((10 - _check_sum(F.concat(b, F.lit("0"))) % 10) % 10).cast("string"))))


def _date(value: Column, digits: Column, key: str) -> Column:
    """A day of the same century, which has 36524 = 92 * 397 or 36525 = 75 * 487 days."""
    first = value.rlike("^[0-9]{4}")
    day_first = F.try_to_timestamp(F.when(~first, digits), F.lit("ddMMyyyy"))
    day = F.coalesce(F.try_to_timestamp(F.when(first, digits), F.lit("yyyyMMdd")), day_first,
                     F.try_to_timestamp(F.when(~first, digits), F.lit("MMddyyyy"))).cast("date")

    def moved(day: Column) -> Column:
        start = F.make_date((F.floor(F.year(day) / 100) * 100).cast("int"), F.lit(1), F.lit(1))
        long = F.year(day) % 400 < 100
        place = permuted(F.datediff(day, start), F.when(long, 75).otherwise(92), F.when(long, 487).otherwise(397), key, F.year(start).cast("string"))
        return F.date_add(start, place.cast("int"))

    def written(day: Column) -> Column:
        return F.when(first, F.date_format(day, "yyyyMMdd")).when(day_first.isNull(), F.date_format(day, "MMddyyyy")).otherwise(F.date_format(day, "ddMMyyyy"))
    return F.when(day.isNotNull(), _dress(value, _bound(_bound(day, moved), written)))


def _address(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("long"))
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda total, p: total * 256 + p)
    moved = permuted(number, F.lit(1 << 16), F.lit(1 << 16), key, F.lit("address"))
    places = F.array(*(F.lit(1 << s).cast("long") for s in (24, 16, 8, 0)))
    written = _bound(moved, lambda m: F.array_join(F.transform(places, lambda p: (F.floor(m / p) % 256).cast("string")), "."))
    return F.when(F.forall(parts, lambda p: p < 256), written)


def _email(value: Column, key: str) -> Column:
    return F.concat(F.lit("user-"), F.substring(F.sha2(F.concat(F.lit(f"{key}|email|"), F.lower(value)), 256), 1, 16), F.lit("@example.org"))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that matches VALUE; the value itself if it isn't valid."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    size = F.length(digits)
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    card = (size >= 13) & (size <= 19) & whole(CARD)
    phone = (size <= 18) & (size >= 7) & (whole(PHONE) | whole(SOCIAL))
    return F.coalesce(
        F.when(F.contains(value, F.lit("@")), _email(value, key))
        .when(whole(ADDRESS), _address(value, key))
        .when(whole(DATE), _date(value, digits, key))
        .when(card, _card(value, key))
        .when(phone, _dress(value, permuted_digits(digits, key, "number"))), value)


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """The same rows and columns, with personal data in column text replaced, and column replaced: how many values were.

    Null and empty texts stay as they are, with 0. Texts without such values aren't touched.
    n_chars, if there, follows the text.
    """
    found = F.when(F.col("text").rlike("[0-9@]"), F.regexp_extract_all("text", F.lit(VALUE), F.lit(0)))
    marked = docs.withColumn("_found", found)
    some = F.size("_found") > 0
    named = marked.withColumn("_names", F.when(some, F.transform("_found", lambda value: pseudonym(value, key))))
    differs = F.filter(F.zip_with("_found", "_names", lambda value, name: value != name), lambda differs: differs)
    parts = F.zip_with(F.split("text", VALUE, -1), "_names", lambda gap, name: F.concat(gap, F.coalesce(name, F.lit(""))))
    changed = named.withColumn("replaced", F.when(some, F.size(differs)).otherwise(0).cast("long")).withColumn(
        "text", F.when(some, F.array_join(parts, "")).otherwise(F.col("text"))).drop("_found", "_names")
    return changed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else changed


def document_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with pseudonyms for personal data, under the demonstration key."""
    return pseudonymise(table(spark, data_dir, "documents"), DEMO_KEY)
