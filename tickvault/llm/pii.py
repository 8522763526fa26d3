"""Replace personal data in texts by format-preserving pseudonyms.

Card and phone numbers, social security numbers, network addresses and dates are read as a number
within the range of their format.  A keyed Feistel network permutes that range: the number is
split in two parts, and each round shifts one part by a keyed hash of the other.  So a pseudonym
keeps the format of its original, different values stay different, and equal values stay linked
across documents.  Mail addresses and credentials have no such range; a keyed hash replaces them.
All of it runs as SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.tables import read_table

ROUNDS = 8
#: Replace it for data that leaves the house: who knows the key can undo the pseudonyms.
DEFAULT_KEY = "pseudonym-key"

_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_YEAR, _MONTH, _DAY = r"(?:1[89]|2[01])\d\d", r"(?:0[1-9]|1[0-2])", r"(?:0[1-9]|[12]\d|3[01])"
MAIL = r"(?<![\w.+%-])[\w.+%-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++"
CREDENTIAL = r"(?i:\b(?:token|secret|password|api[_-]?key)) {0,3}[=:] {0,3}[\"']?[\w+/-]{8,}"
DATE = rf"(?<!\d)(?:{_YEAR}[-/.]{_MONTH}[-/.]{_DAY}|{_DAY}[-/.]{_DAY}[-/.]{_YEAR})(?!\d)"
CARD = r"(?<!\d)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)"
PHONE = r"\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){6,12}(?!\d)|(?<!\d)\(\d{3}\) ?\d{3}-\d{4}(?!\d)"
SOCIAL_SECURITY = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
ADDRESS = rf"(?<![\d.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\d)"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def permuted(value: Column, left: Column, right: Column, key: str) -> Column:
    """A keyed permutation of the whole numbers from 0 to ``left * right - 1``."""

    def keyed_hash(part: Column, turn: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), left, right, turn, part), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")

    def shift(halves: Column, turn: Column) -> Column:
        a, b = halves["a"], halves["b"]
        even = turn % 2 == 0
        return F.struct(
            F.when(even, (a + keyed_hash(b, turn) % left) % left).otherwise(a).alias("a"),
            F.when(even, b).otherwise((b + keyed_hash(a, turn) % right) % right).alias("b"),
        )

    value, left, right = value.cast("long"), left.cast("long"), right.cast("long")
    start = F.struct(((value - value % right) / right).cast("long").alias("a"), (value % right).alias("b"))
    turns = F.array(*map(F.lit, range(ROUNDS)))
    return F.aggregate(turns, start, shift, lambda halves: halves["a"] * right + halves["b"])


def _permuted_digits(digits: Column, key: str) -> Column:
    """Up to 18 digits as another string of as many digits."""

    def power(places: Column) -> Column:
        return F.rpad(F.lit("1"), places + 1, "0").cast("long")

    size = F.length(digits)
    half = F.floor(size / 2).cast("int")
    return F.lpad(permuted(digits, power(half), power(size - half), key).cast("string"), size, "0")


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, r"\D", "")


def _poured(digits: Column, form: Column) -> Column:
    """``form`` with its digits replaced one by one; what stands between them stays."""

    def at(place: Column) -> Column:
        own = F.substring(form, place, F.lit(1))
        nth = F.length(_digits(F.substring(form, F.lit(1), place)))
        return F.when(own.rlike(r"\d"), F.substring(digits, nth, F.lit(1))).otherwise(own)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(form)), at), "")


def _card(found: Column, key: str) -> Column:
    """A number with a valid check digit gives another such number; others are no cards."""

    def renewed(body: Column) -> Column:
        endings = F.array(*map(F.lit, "0123456789"))
        return F.concat(body, F.element_at(F.filter(endings, lambda last: F.call_function("luhn_check", F.concat(body, last))), 1))

    digits = _digits(found)
    body = _permuted_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key)
    number = _let(_let(body, renewed), lambda new: _poured(new, found))
    return F.when(F.call_function("luhn_check", digits), number).otherwise(found)


def _date(found: Column, key: str) -> Column:
    """A day of the years 1800 to 2199 gives another one, in the same order of day and month.

    Where the year comes last, the day is read first unless that gives no date.
    """
    digits = _digits(found)
    result = found
    for order in ("MMddyyyy", "ddMMyyyy", "yyyyMMdd"):
        day = F.try_to_timestamp(digits, F.lit(order)).cast("date")
        days = F.datediff(day, F.lit("1800-01-01").cast("date"))
        fits = found.rlike(r"^\d{4}\D") if order == "yyyyMMdd" else ~found.rlike(r"^\d{4}\D")
        new = F.date_add(F.lit("1800-01-01").cast("date"), permuted(days, F.lit(27), F.lit(5411), key).cast("int"))
        poured = _let(F.date_format(new, order), lambda changed: _poured(changed, found))
        result = F.when(fits & days.between(0, 146096), poured).otherwise(result)
    return result


def _phone(found: Column, key: str) -> Column:
    """The country code stays; the other digits change."""
    code = F.regexp_extract(found, r"^\+\d{1,3}(?=\D)|^\+\d|", 0)
    rest = F.substring(found, F.length(code) + 1, F.length(found))
    return F.concat(code, _let(_permuted_digits(_digits(rest), key), lambda new: _poured(new, rest)))


def _social_security(found: Column, key: str) -> Column:
    return _let(_permuted_digits(_digits(found), key), lambda new: _poured(new, found))


def _address(found: Column, key: str) -> Column:
    octets = F.transform(F.split(found, r"\."), lambda part: part.cast("long"))
    number = F.aggregate(octets, F.lit(0).cast("long"), lambda total, part: total * 256 + part)
    new = permuted(number, F.lit(65536), F.lit(65536), key)
    return _let(new, lambda n: F.concat_ws(".", *[(F.shiftright(n, s) % 256).cast("string") for s in (24, 16, 8, 0)]))


def _mail(found: Column, key: str) -> Column:
    name = F.substring(F.sha2(F.concat(F.lit(key), F.lower(found)), 256), 1, 16)
    return F.concat(F.lit("u"), name, F.lit("@mail.invalid"))


def _credential(found: Column, key: str) -> Column:
    """The label stays; the value becomes as many hexadecimal digits, at most 64."""
    label = F.regexp_extract(found, "^[^=:]+[=:] *[\"']?", 0)
    value = F.substring(found, F.length(label) + 1, F.length(found))
    return F.concat(label, F.substring(F.sha2(F.concat(F.lit(key), value), 256), F.lit(1), F.length(value)))


#: Tried in this order; each pattern decides on a match as a whole.
KINDS = (
    (MAIL, _mail),
    (CREDENTIAL, _credential),
    (DATE, _date),
    (CARD, _card),
    (PHONE, _phone),
    (SOCIAL_SECURITY, _social_security),
    (ADDRESS, _address),
)
_ANY = "|".join(pattern for pattern, _ in KINDS)


def pseudonymised(text: Column, key: str = DEFAULT_KEY) -> Column:
    """``text`` with every piece of personal data replaced by its pseudonym.

    Texts without any, null and empty ones included, come back unchanged.
    """

    def pseudonym(found: Column) -> Column:
        result = found
        for pattern, change in reversed(KINDS):
            result = F.when(found.rlike(f"^(?:{pattern})$"), change(found, key)).otherwise(result)
        return result

    between = F.split(text, _ANY, -1)
    changed = F.transform(F.regexp_extract_all(text, F.lit(_ANY), F.lit(0)), pseudonym)
    joined = F.zip_with(between, changed, lambda plain, new: F.concat(plain, F.coalesce(new, F.lit(""))))
    marked = text.rlike(r"[0-9@=:]") & text.rlike(_ANY)
    return F.when(marked, F.array_join(joined, "")).otherwise(text)


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` with pseudonyms in their ``text``; ``changed`` tells which had any."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", pseudonymised(F.col("text")).alias("new"))
    return docs.select("doc_id", F.col("new").alias("text"), (~F.col("new").eqNullSafe(F.col("text"))).alias("changed"))


def with_pseudonyms(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with pseudonyms in their text."""
    return docs.withColumn("text", pseudonymised(F.col("text")))
