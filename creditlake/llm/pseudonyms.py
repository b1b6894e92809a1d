"""Format-preserving pseudonyms for personal data, in Spark's own expressions.

Numbers and dates that pass their format's check are permuted within that format by a
keyed Feistel network: a card number becomes another valid card number, a date another
date. The same value gives the same pseudonym in every document, so records stay linked,
and different values never share one.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.sources.tables import read_table

ROUNDS = 10
#: What may be private, each kind with its surroundings ruled out where they matter.
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
MONTHS = "janfebmaraprmayjunjulaugsepoctnovdec"
MONTH = (
    r"(?i:jan(?:uary)?|feb(?:ruary)?|mar(?:ch)?|apr(?:il)?|may|june?|july?|aug(?:ust)?|sept?(?:ember)?|oct(?:ober)?"
    r"|nov(?:ember)?|dec(?:ember)?)\.?"
)
DAY = r"\d\d?(?:st|nd|rd|th)?"
DATE = (
    r"(?<![\d/.-])(?:\d{4}-\d\d?-\d\d?|\d{4}/\d\d?/\d\d?|\d\d?/\d\d?/\d{4}|\d\d?\.\d\d?\.\d{4}|\d\d?-\d\d?-\d{4}"
    rf"|{DAY}(?: of)?[ -]{MONTH},?[ -]\d{{4}})(?![/.-]?\d)"
)
MONTH_FIRST = rf"(?<!\p{{L}}){MONTH} {DAY},? \d{{4}}(?!\d)"
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?!-?\d)"
#: What may stand between two digits of a phone number.
JOINT = r"(?:[ ./-]?\(|\)?[ ./-]?)"
COUNTRY = r"(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
#: Four groups of four are a card, and these digits a date.
NO_PHONE = r"(?!\d{4}(?:[ -]\d{4}){3}(?!\d)|\d\d?[./-]\d\d?[./-]\d{4})"
ABROAD = (
    r"(?<![\d+])\+(?:\d{1,3}[ -]?(?:\(\d{2,4}\)|\d{2,4})[ -]\d{3}[ -]\d{4}"
    rf"|1(?:{JOINT}\d){{10}}|[1-9](?:{JOINT}\d){{7,14}})(?!\d)"
    rf"|(?<![\w+./-]){NO_PHONE}00[1-9](?:{JOINT}\d){{8,13}}(?!\w)"
)
#: National numbers: North American ones, those with a leading zero, and any behind a word for a phone.
#: Nine digits or more in one piece may be any number, so only such a word makes them a phone's.
PHONE = (
    rf"{ABROAD}|\(\d{{3}}\) ?\d{{3}}[ .-]?\d{{4}}(?!\d)"
    r"|(?<![\w+$€£/=#]|\d[.-]|\.)(?:"
    r"(?!\d{9})(?:1[ .-]?)?(?:\d{3}[.-]\d{3}[.-]\d{4}|[2-9]\d\d ?[2-9]\d\d[ -]?\d{4})(?!\w)"
    rf"|{NO_PHONE}(?!\d{{9}})0[1-9](?:{JOINT}\d){{7,10}}(?!\w))"
    rf"|(?<!\w)\(0[1-9](?:{JOINT}\d){{7,10}}(?!\w)"
    rf"|(?<=(?:[Tt]el|TEL|[Pp]hone|PHONE|[Ff]ax|FAX|[Mm]obile|[Cc]ell)[.:]{{0,2}} ?){NO_PHONE}\d(?:{JOINT}\d){{6,11}}(?!\w)"
)
#: How many letters and digits the countries' bank account numbers (IBAN) have.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV", 29: "BR PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
ACCOUNT = "|".join(
    rf"(?:{'|'.join(countries.split())})\d\d(?: ?[0-9A-Z]){{{length - 4}}}" for length, countries in ACCOUNT_LENGTHS.items()
)
ACCOUNT = rf"(?<![\p{{L}}\p{{N}}])(?:{ACCOUNT})(?![\p{{L}}\p{{N}}])"
#: Numbers in a row, with 13 digits or more: one or several cards in any grouping, maybe with other numbers around.
CARD = r"(?<!\d)(?=(?:\d[ -]?){12}\d)\d{1,19}+(?!\d)(?:[ -]\d{1,19}+(?!\d)){0,500}+"
SECRET = r"(?<![0-9A-Za-z])(?:(?=[a-f]*\d)[0-9a-f]{32,64}|(?=[A-F]*\d)[0-9A-F]{32,64})(?![0-9A-Za-z])"
#: One look at the next character rules out most places before the patterns are tried.
PRIVATE = (
    f"(?=[A-Z]{{2}}\\d\\d){ACCOUNT}|(?=[\\da-fA-F]{{8}}){SECRET}|(?=[\\d+(])(?:{'|'.join((ADDRESS, DATE, SOCIAL, PHONE, CARD))})"
    f"|(?=[JFMASONDjfmasond]){MONTH_FIRST}|{EMAIL}"
)
#: Every private value has one of these characters.
TELLTALE = r"[\d@]"
#: Dates are permuted within one cycle of the calendar, 1800 to 2199: 27 x 5411 days.
FIRST_DAY, DAY_PARTS = "1800-01-01", (27, 5411)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def permuted(left: Column, right: Column, lefts: Column, rights: Column, key: Column, kind: str) -> Column:
    """A keyed permutation of the pairs (a, b) below (lefts, rights), applied to (left, right).

    Every round adds to one half a keyed hash of the other one, which can be undone
    with the key; so no two pairs meet.
    """

    def hashed(turn: Column, half: Column, below: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", key, F.lit(kind), lefts.cast("string"), turn.cast("string"), half.cast("string")), 256)
        return F.pmod(F.conv(F.substring(digest, 1, 15), 16, 10).cast("long"), below)

    def turned(state: Column, turn: Column) -> Column:
        a, b = state["a"], state["b"]
        even = turn % 2 == 0
        return F.struct(
            F.when(even, F.pmod(a + hashed(turn, b, lefts), lefts)).otherwise(a).alias("a"),
            F.when(even, b).otherwise(F.pmod(b + hashed(turn, a, rights), rights)).alias("b"),
        )

    start = F.struct(left.cast("long").alias("a"), right.cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turned)


def permuted_digits(digits: Column, key: Column, kind: str) -> Column:
    """Another string of as many digits (2 to 36)."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = (F.length(digits) - half).cast("int")
    power = lambda n: F.pow(F.lit(10.0), n).cast("long")
    padded = lambda x, size: F.lpad(x.cast("string"), size, F.lit("0"))
    pair = permuted(digits.substr(F.lit(1), half), digits.substr(half + 1, rest), power(half), power(rest), key, kind)
    return bound(pair, lambda p: F.concat(padded(p["a"], half), padded(p["b"], rest)))


def _in_format(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced, in order, by ``digits``."""
    places = F.sequence(F.lit(1), F.length(value))
    number = lambda i: F.length(F.regexp_replace(value.substr(F.lit(1), i), r"\D", ""))
    own = lambda i: value.substr(i, F.lit(1))
    put = lambda new: lambda i: F.when(own(i).rlike(r"\d"), new.substr(number(i), F.lit(1))).otherwise(own(i))
    return bound(digits, lambda new: F.array_join(F.transform(places, put(new)), ""))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _card(value: Column, key: Column) -> Column:
    """The pseudonym of a valid card number."""
    digits = _digits(value)

    def checked(payload: Column) -> Column:
        """``payload`` with the last digit that makes it valid."""
        whole = F.transform(F.sequence(F.lit(0), F.lit(9)), lambda last: F.concat(payload, last.cast("string")))
        return F.filter(whole, lambda number: F.call_function("luhn_check", number))[0]

    return _in_format(value, bound(permuted_digits(digits.substr(F.lit(1), F.length(digits) - 1), key, "card"), checked))


def _cards(value: Column, key: Column) -> Column:
    """``text``: numbers in a row with the cards among them replaced, and ``times``: how many.

    From left to right, the longest row of whole groups that is a valid number is a card.
    Groups of one or two digits belong to a card only if nothing else is in the row.
    """

    def read(groups: Column) -> Column:
        last = F.size(groups) - 1
        row = lambda i, j: F.array_join(F.slice(groups, i + 1, j - i + 1), "")

        def valid(i: Column, j: Column) -> Column:
            digits = _digits(row(i, j))
            grouped = ((i == 0) & (j == last)) | ~row(i, j).rlike(r"(?<!\d)\d\d?(?!\d)")
            return F.length(digits).between(13, 19) & grouped & F.call_function("luhn_check", digits)

        def turned(state: Column, i: Column) -> Column:
            end = F.array_max(F.filter(F.sequence(i, F.least(i + 18, last)), lambda j: valid(i, j)))
            step = lambda j: F.struct(
                F.concat(state["text"], F.when(j.isNull(), row(i, i)).otherwise(_card(row(i, j), key))).alias("text"),
                (F.coalesce(j, i) + 1).alias("next"),
                (state["times"] + F.when(j.isNull(), 0).otherwise(1)).alias("times"),
            )
            return F.when(i < state["next"], state).otherwise(bound(end, step))

        start = F.struct(F.lit("").alias("text"), F.lit(0).alias("next"), F.lit(0).alias("times"))
        return F.aggregate(F.sequence(F.lit(0), last), start, turned, lambda state: state.dropFields("next"))

    return bound(F.regexp_extract_all(value, F.lit(r"\d+\D?"), F.lit(0)), read)


def _account(value: Column, key: Column) -> Column:
    """The pseudonym of a bank account number: another valid one of the same country and bank letters."""
    plain = F.replace(value, F.lit(" "), F.lit(""))

    def remainder(number: Column) -> Column:
        """``number`` modulo 97, with A to Z read as 10 to 35."""
        code = lambda c: F.when(c.rlike(r"\d"), c.cast("int")).otherwise(F.ascii(c) - 55)
        add = lambda total, c: (total * F.when(c.rlike(r"\d"), 10).otherwise(100) + code(c)) % 97
        return F.aggregate(F.split(number, "(?!^)(?!$)"), F.lit(0), add)

    country, own = F.substring(plain, 1, 2), plain.substr(F.lit(5), F.length(plain))

    def checked(new: Column) -> Column:
        check = F.lpad((98 - remainder(F.concat(new, country, F.lit("00")))).cast("string"), 2, F.lit("0"))
        return F.concat(country, check, new)

    def spaced(new: Column) -> Column:
        """``new`` with the spaces of ``value``."""
        place = lambda i: F.length(F.replace(value.substr(F.lit(1), i), F.lit(" "), F.lit("")))
        put = lambda i: F.when(value.substr(i, F.lit(1)) == " ", " ").otherwise(new.substr(place(i), F.lit(1)))
        return F.array_join(F.transform(F.sequence(F.lit(1), F.length(value)), put), "")

    moved = bound(bound(_in_format(own, permuted_digits(_digits(own), key, "account")), checked), spaced)
    valid = remainder(F.concat(own, F.substring(plain, 1, 4))) == 1
    return F.when(valid & (F.length(_digits(own)) > 1), moved).otherwise(value)


def _phone(value: Column, key: Column) -> Column:
    """Another number of the same country; the same one in any grouping, with or without its prefix."""
    prefix = F.regexp_extract(value, rf"^(?:\+(?:\d{{1,3}}(?!\d)|{COUNTRY})|00{COUNTRY}|\(?0|1(?=(?:\D*\d){{10}}$))", 0)
    number = value.substr(F.length(prefix) + 1, F.length(value))
    return F.concat(prefix, _in_format(number, permuted_digits(_digits(number), key, "phone")))


def _date(value: Column, key: Column) -> Column:
    """Another day in the same form. 3/4/2024 is read as March 4, 3.4.2024 and 3-4-2024 as April 3,
    and either the other way round where only that is a date."""
    parts = F.regexp_extract_all(value, F.lit(r"(?<!\d)\d\d?(?!\d)"), F.lit(0))
    first, second = F.get(parts, F.lit(0)).cast("int"), F.get(parts, F.lit(1)).cast("int")
    name = F.regexp_extract(value, r"\p{L}{3,}", 0)
    named, year_first = name != "", value.rlike(r"^\d{4}")
    day_first = ~year_first & F.when(value.contains("/"), first > 12).otherwise(second <= 12)
    month = F.when(named, ((F.position(F.lower(F.substring(name, 1, 3)), F.lit(MONTHS)) + 2) / 3).cast("int"))
    month = month.when(day_first, second).otherwise(first)
    day = F.when(named | day_first, first).otherwise(second)
    written = F.concat_ws("-", F.regexp_extract(value, r"\d{4}", 0), month, day)
    number = F.date_diff(F.try_to_timestamp(written, F.lit("yyyy-M-d")).cast("date"), F.lit(FIRST_DAY).cast("date"))
    lefts, rights = DAY_PARTS

    def formed(moved: Column) -> Column:
        part = lambda form: F.date_format(moved, form)
        short = value.rlike(r"(?<!\d)[1-9](?!\d)") | (named & ~value.rlike(r"(?<!\d)0\d(?!\d)"))
        new_day, new_month = F.when(short, part("d")).otherwise(part("dd")), F.when(short, part("M")).otherwise(part("MM"))
        mark = F.regexp_extract(value, "[-/.]", 0)
        numeric = (
            F.when(year_first, F.concat(part("yyyy"), mark, new_month, mark, new_day))
            .when(day_first, F.concat(new_day, mark, new_month, mark, part("yyyy")))
            .otherwise(F.concat(new_month, mark, new_day, mark, part("yyyy")))
        )
        ending = F.when(F.dayofmonth(moved).isin(1, 21, 31), "st").when(F.dayofmonth(moved).isin(2, 22), "nd")
        ending = ending.when(F.dayofmonth(moved).isin(3, 23), "rd").otherwise("th")
        new_name = F.when(F.lower(name).isin("may", "june", "july") | (F.length(name) > 4), part("MMMM")).otherwise(part("MMM"))
        new_name = F.when(name == F.upper(name), F.upper(new_name)).otherwise(new_name)
        words = F.regexp_replace(F.regexp_replace(value, F.lit(r"\p{L}{3,}"), new_name), F.lit(r"\d{4}"), part("yyyy"))
        words = F.regexp_replace(words, F.lit(r"(?<!\d)\d\d?(?!\d)"), new_day)
        return F.when(named, F.regexp_replace(words, F.lit(r"(?<=\d)(?:st|nd|rd|th)"), ending)).otherwise(numeric)

    def moved(day: Column) -> Column:
        pair = permuted(F.floor(day / rights), day % rights, F.lit(lefts), F.lit(rights), key, "date")
        new = bound(pair, lambda p: F.date_add(F.lit(FIRST_DAY).cast("date"), (p["a"] * rights + p["b"]).cast("int")))
        return F.when(day.between(0, lefts * rights - 1), bound(new, formed)).otherwise(value)

    return bound(number, moved)


def _address(value: Column, key: Column) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda x: x.cast("int"))
    pair = permuted(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], F.lit(65536), F.lit(65536), key, "address")
    written = lambda p: [x.cast("string") for half in (p["a"], p["b"]) for x in (F.floor(half / 256), half % 256)]
    moved = bound(pair, lambda p: F.concat_ws(".", *written(p)))
    return F.when(F.forall(parts, lambda x: x < 256), moved).otherwise(value)


def pseudonym(value: Column, key: Column) -> Column:
    """``text``: one found value with its pseudonym, or as it was if it fails its format's check,
    and ``times``: how many values were replaced in it.

    Names in e-mail addresses and hexadecimal secrets have no numeric format; they become
    a keyed digest.
    """
    digest = F.sha2(F.concat_ws("|", key, F.lower(value)), 256)
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    secret = F.substring(digest, 1, 64).substr(F.lit(1), F.length(value))
    secret = F.when(value.rlike("[A-F]"), F.upper(secret)).otherwise(secret)
    kinds = [
        (value.contains("@"), F.concat(F.lit("p"), F.substring(digest, 1, 12), F.lit("@"), F.substring_index(value, "@", -1))),
        (whole(ACCOUNT), _account(value, key)),
        (whole("[0-9a-fA-F]{32,64}"), secret),
        (whole(SOCIAL), _in_format(value, permuted_digits(_digits(value), key, "social"))),
        (whole(f"{DATE}|{MONTH_FIRST}"), _date(value, key)),
        (whole(ADDRESS), _address(value, key)),
    ]
    single = reduce(lambda rest, kind: F.when(kind[0], kind[1]).otherwise(rest), reversed(kinds), _phone(value, key))
    counted = bound(single, lambda new: F.struct(new.alias("text"), (new != value).cast("int").alias("times")))
    return F.when(whole(CARD) & ~whole(ABROAD), _cards(value, key)).otherwise(counted)


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with private values in the text replaced, and their number as n_replaced.

    Found are e-mail addresses, phone numbers, IPv4 addresses, dates with a four-digit year
    (in figures or with an English month), social security numbers, payment cards, bank
    accounts (IBAN) and long hexadecimal secrets. Phone numbers are international, North American or have a leading
    zero; others, and those written in one piece, are found behind a word such as "Tel". Numbers that fail their check
    (the cards' last digit, the accounts' check digits, an address part above 255, a day that doesn't exist) stay. Null
    texts stay null. An existing column n_replaced is overwritten. Whoever has ``key`` can
    undo the permutations, so keep it apart from the output. It travels as data, so that no
    query plan or event log shows it. An empty key is refused.
    """
    if not key:
        raise ValueError("pseudonyms need a secret key")
    secret = docs.sparkSession.createDataFrame([(key,)], "secret string").scalar()
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "n_replaced"]).alias("row")
    text = F.col(f"row.`{text_col}`")
    found = docs.select(row, secret.alias("secret")).withColumn("found", F.when(text.rlike(TELLTALE), F.regexp_extract_all(text, F.lit(PRIVATE), F.lit(0))))
    moved = found.withColumn("moved", F.transform("found", lambda value: pseudonym(value, F.col("secret"))))
    pieces = F.zip_with(F.split(text, PRIVATE, -1), "moved", lambda before, value: F.concat(before, F.coalesce(value["text"], F.lit(""))))
    replaced = F.when(F.size("found") > 0, F.array_join(pieces, "")).otherwise(text)
    changed = F.aggregate("moved", F.lit(0), lambda total, value: total + value["times"])
    return moved.select(
        *[replaced.alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns if c != "n_replaced"],
        F.coalesce(changed, F.lit(0)).alias("n_replaced"),
    )


def private_data_replaced(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with pseudonyms for personal data.

    The key is the session setting ``spark.creditlake.pseudonym.secret``; Spark hides settings
    of such names in its logs. Without it, the run draws a key that nobody keeps: values stay
    linked within the run, and no one can undo or repeat their pseudonyms.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymise(docs, key=spark.conf.get("spark.creditlake.pseudonym.secret", None) or secrets.token_hex(32))
