"""Replace personal identifiers by pseudonyms of the same format.

A Feistel network permutes the values of a format under a key: equal values
get equal pseudonyms in all documents, different ones different pseudonyms,
and a pseudonym is itself a valid value. Everything is built from SQL
functions; texts without an identifier are passed on as they are.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.expressions import let

_BYTE = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_PHONES = (
    r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{3}[.-])\d{3,4}[ .-]\d{3,4}",
    r"\+\d(?:[ .-]?\d){7,14}",  # any country
    r"\+\d{1,3} ?\(\d{1,4}\) ?\d(?:[ .-]?\d){4,10}",
    # Without a country code, numbers parted by spaces must not be beside others, as they are in tables.
    r"(?<!\d )\d{3} \d{3} \d{4}(?! \d)",
    r"(?<!\d )0\d(?:[ .-]\d\d){4}(?! \d)",  # as in France
    r"(?<!\d )0\d{2,4} (?:\d{3,4} \d{3,4}|\d{5,8})(?! \d)",  # as in Britain and Germany
    r"(?<!\d )[6-9]\d\d (?:\d{3} (?!000)\d{3}|\d\d \d\d \d\d)(?! \d)",  # as in Spain, but no round number
)
#: Country codes of one and two digits; all others have three.
COUNTRY_CODE = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
#: First digits and lengths of the numbers that card issuers give out.
CARD_NUMBER = (
    r"^(?:4(?:\d{12}|\d{15}|\d{18})|(?:5[1-5]\d\d|222[1-9]|22[3-9]\d|2[3-6]\d\d|27[01]\d|2720)\d{12}|3[47]\d{13}"
    r"|3(?:0[0-5]|[689]\d)\d{11}|35(?:2[89]|[3-8]\d)\d{12}|(?:50|5[6-9]|6\d)\d{11,17}|81\d{14,17})$"
)
#: Groups of four digits in a row, which may hold several cards, numbers beside one, or a table of other figures.
_FOURS = r"\d{4}(?:[ \n-]\d{4}(?!\d)){3,}+(?:[ -]\d{1,3}(?![ -]?\d))?"
_CARD = rf"(?:{_FOURS}|\d{{4}}[ -]\d{{6}}[ -]\d{{4,5}}|\d{{13,19}})(?![\w-])"
#: Where identifiers may stand, by kind. Cards and dates are then validated.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@(?:[A-Za-z0-9-]++\.)++[A-Za-z]{2,}",
    "ip": rf"(?<![\d.])(?:{_BYTE}\.){{3}}{_BYTE}(?!\.?\d)",
    "phone": rf"(?<![\w+])(?:{'|'.join(_PHONES)})(?!\w)",
    "social": r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-])",
    "date": r"(?<![\w-])\d{4}-\d\d-\d\d(?![\w-])|(?<![\w./])\d\d\.\d\d\.\d{4}(?![\w/])|(?<![\w./])\d\d/\d\d/\d{4}(?![\w/])",
    "card": rf"(?<![\w.+-]){_CARD}",
}
#: Of two that a date fits, the later one counts.
DATE_FORMATS = {"yyyy-MM-dd": r"^\d{4}-", "dd.MM.yyyy": r"^\d\d\.", "dd/MM/yyyy": r"^\d\d/", "MM/dd/yyyy": r"^\d\d/"}
ROUNDS = 8
#: Dates are permuted within 100 years, such as 1925 to 2024, or what the years 1 to 9999 leave
#: of them. For each number of days that these can have, one of its divisors.
DAYS = {36525: 487, 36524: 397, 27393: 397, 8766: 487}


def feistel(left: Column, right: Column, sizes: tuple[Column, Column], key: str, domain: Column) -> Column:
    """Permute the pairs (left, right) below ``sizes``; a struct (a, b) in the same order.

    Rounds add a keyed hash of one half to the other, in turn. ``domain``
    names the format, so that each has a permutation of its own.
    """

    def turn(pair: Column, i: Column) -> Column:
        size = F.when(i % 2 == 0, sizes[0]).otherwise(sizes[1])
        text = F.concat_ws("|", F.lit(key), domain, i, pair["b"])
        mixed = F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("long")
        return F.struct(pair["b"].alias("a"), ((pair["a"] + mixed) % size).alias("b"))

    start = F.struct(left.cast("long").alias("a"), right.cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)  # an even number of swaps


def permute_digits(digits: Column, key: str, domain: str) -> Column:
    """A string of 2 to 34 digits as another one of the same length."""

    def of(d: Column) -> Column:
        half = F.floor(F.length(d) / 2).cast("int")
        rest = F.length(d) - half
        sizes = (F.rpad(F.lit("1"), half + 1, "0").cast("long"), F.rpad(F.lit("1"), rest + 1, "0").cast("long"))
        pair = feistel(F.substring(d, F.lit(1), half), F.substring(d, half + 1, rest), sizes, key, F.concat(F.lit(domain), F.length(d)))
        return let(pair, lambda p: F.concat(F.lpad(p["a"].cast("string"), half, "0"), F.lpad(p["b"].cast("string"), rest, "0")))

    return let(digits, of)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def with_digits(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced, in order, by ``digits``."""

    def put(done: Column, char: Column) -> Column:
        digit = char.between("0", "9")
        return F.struct(
            F.concat(done["text"], F.when(digit, F.substring(digits, done["next"], F.lit(1))).otherwise(char)).alias("text"),
            (done["next"] + digit.cast("int")).alias("next"),
        )

    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))
    return F.aggregate(F.split(form, ""), start, put, lambda d: d["text"])


def luhn_sum(digits: Column) -> Column:
    """The checksum of a card number; valid ones are divisible by 10."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)


def _is_card(digits: Column) -> Column:
    return digits.rlike(CARD_NUMBER) & F.when(F.length(digits) <= 19, luhn_sum(digits) % 10 == 0).otherwise(False)


def _one_card(card: Column, key: str) -> Column:
    """The issuer's four digits stay, the last one is the checksum."""

    def of(d: Column) -> Column:
        body = F.concat(F.substring(d, 1, 4), permute_digits(F.substring(d, F.lit(5), F.length(d) - 5), key, "card"))
        check = let(body, lambda b: F.concat(b, ((10 - luhn_sum(F.concat(b, F.lit("0"))) % 10) % 10).cast("string")))
        return F.when(_is_card(d), with_digits(card, check)).otherwise(card)

    return let(_digits(card), of)


def _card(match: Column, key: str) -> Column:
    """A card, or the cards in a row of groups if they are half of it; a table of figures rarely holds as many."""

    def starts(groups: Column) -> Column:
        """Numbers of the groups that cards start with."""

        def turn(done: Column, i: Column) -> Column:
            card = F.concat(*(F.get(groups, i + k) for k in range(4)))
            found = F.when(i >= done["next"], _is_card(card)).otherwise(False)
            return F.when(found, F.struct((i + 4).alias("next"), F.concat(done["at"], F.array(i)).alias("at"))).otherwise(done)

        none = F.struct(F.lit(0).alias("next"), F.array().cast("array<int>").alias("at"))
        return F.aggregate(F.sequence(F.lit(0), F.size(groups) - 4), none, turn, lambda d: d["at"])

    def replaced(at: Column) -> Column:
        def part(first: Column, i: Column) -> Column:
            """The card that starts with a group, and what stands between it and the next card."""
            card = F.substring(match, 5 * first + 1, F.lit(19))
            rest = F.coalesce(5 * F.get(at, i + 1), F.length(match)) - 5 * first - 19
            return F.concat(_one_card(card, key), F.substring(match, 5 * first + 20, rest))

        return F.concat(F.substring(match, F.lit(1), 5 * at[0]), F.array_join(F.transform(at, part), ""))

    groups = F.split(match, r"[ \n-]")
    row = let(let(groups, starts), lambda at: F.when((F.size(at) > 0) & (8 * F.size(at) >= F.size(groups)), replaced(at)))
    single = F.when(F.length(match) <= 23, _one_card(match, key)).otherwise(match)
    return F.when(match.rlike(f"^{_FOURS}$"), F.coalesce(row, single)).otherwise(single)


def _phone(match: Column, key: str) -> Column:
    """The country code stays, and so does the 0 that may stand in its place: a number's forms keep one pseudonym."""

    def of(p: Column) -> Column:
        digits = _digits(p["n"])
        own = F.regexp_replace(digits, "^0", "")
        return F.concat(p["c"], with_digits(p["n"], F.concat(F.regexp_extract(digits, "^0?", 0), permute_digits(own, key, "phone"))))

    country = F.regexp_extract(match, COUNTRY_CODE, 0)
    return let(F.struct(country.alias("c"), F.substring(match, F.length(country) + 1, F.length(match)).alias("n")), of)


def _social(match: Column, key: str) -> Column:
    """Within 001-665, 01-99 and 0001-9999, or 667-899 for the rest."""
    area, rest = F.substring(match, 1, 3).cast("long"), (F.substring(match, 5, 2).cast("long") - 1) * 9999 + F.substring(match, 8, 4).cast("long") - 1
    low = area < 666
    first = F.when(low, 1).otherwise(667)
    count = F.when(low, 665).otherwise(233).cast("long")
    pair = feistel(area - first, rest, (count, F.lit(99 * 9999).cast("long")), key, F.concat(F.lit("social"), count))
    return let(pair, lambda p: F.format_string("%03d-%02d-%04d", p["a"] + first, F.floor(p["b"] / 9999) + 1, p["b"] % 9999 + 1))


def _date(match: Column, key: str) -> Column:
    """Valid dates move within their 100 years; others stay."""

    def moved(day: Column) -> Column:
        century = (F.floor((F.year(day) - 25) / 100) * 100 + 25).cast("int")
        first = F.make_date(F.greatest(century, F.lit(1)), F.lit(1), F.lit(1))
        days = F.datediff(F.make_date(F.least(century + 99, F.lit(9999)), F.lit(12), F.lit(31)), first) + 1

        def within(x: Column) -> Column:
            size = F.element_at(F.create_map(*(F.lit(n) for pair in DAYS.items() for n in pair)), x["days"]).cast("long")
            at = F.datediff(day, x["first"]).cast("long")
            pair = feistel(F.floor(at / size), at % size, (F.floor(x["days"] / size), size), key, F.concat(F.lit("date"), century))
            return let(pair, lambda p: F.date_add(x["first"], (p["a"] * size + p["b"]).cast("int")))

        return let(F.struct(first.alias("first"), days.alias("days")), within)

    result = match
    for form, start in DATE_FORMATS.items():
        day = F.try_to_timestamp(match, F.lit(form)).cast("date")
        valid = match.rlike(start) & F.coalesce(F.year(day).between(1, 9999), F.lit(False))
        result = F.when(valid, F.date_format(let(day, moved), form)).otherwise(result)
    return result


def _ip(match: Column, key: str) -> Column:
    parts = F.transform(F.split(match, r"\."), lambda x: x.cast("long"))
    half = F.lit(1 << 16).cast("long")
    pair = let(parts, lambda x: feistel(x[0] * 256 + x[1], x[2] * 256 + x[3], (half, half), key, F.lit("ip")))
    return let(
        pair, lambda p: F.concat_ws(".", F.floor(p["a"] / 256), p["a"] % 256, F.floor(p["b"] / 256), p["b"] % 256)
    )


def _email(match: Column, key: str) -> Column:
    """Addresses have no fixed number of values, so a keyed hash names them."""
    name = F.sha2(F.concat_ws("|", F.lit(key), F.lit("email"), F.lower(match)), 256)
    return F.concat(F.lit("user-"), F.substring(name, 1, 16), F.lit("@example.invalid"))


_REPLACE = {"email": _email, "ip": _ip, "phone": _phone, "social": _social, "date": _date, "card": _card}


def pseudonym(match: Column, key: str) -> Column:
    """What replaces a match of ``PATTERNS``; what fails validation stays."""
    result = match
    for kind in reversed(PATTERNS):
        result = F.when(match.rlike(f"^(?:{PATTERNS[kind]})$"), _REPLACE[kind](match, key)).otherwise(result)
    return result


#: The session setting that holds the key. Whoever knows it can undo the pseudonyms.
KEY_SETTING = "spark.starloom.pseudonymKey"


def session_key(spark: SparkSession) -> str:
    """The key in ``KEY_SETTING``, or a random one, which links values within one run only."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(16)


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the identifiers in ``text`` replaced under ``key``.

    E-mail and IPv4 addresses, phone numbers, US social security numbers,
    valid card numbers and valid dates are replaced. A row of four-digit
    groups counts as cards if they make up half of it at least. All other
    text, all other columns and the order of columns stay; null texts
    stay null; equal rows stay equal; an empty table stays empty. Whoever
    holds the key can compute the pseudonym of a known value.
    """
    pattern = "|".join(PATTERNS.values())

    def rebuilt(found: Column) -> Column:
        parts = F.zip_with(
            F.split("text", pattern, -1), found, lambda t, m: F.concat(t, F.when(m.isNull(), "").otherwise(pseudonym(m, key)))
        )
        return F.when(F.size(found) == 0, F.col("text")).otherwise(F.array_join(parts, ""))

    return docs.withColumn("text", let(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)), rebuilt))
