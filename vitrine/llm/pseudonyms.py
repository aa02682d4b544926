"""Replace personal numbers, dates and addresses in texts by pseudonyms of the same format.

A value is read as a row of symbols, each with as many possible values as its place allows: 10 for a
digit, 256 for a part of an IP address. A Feistel network with a secret key permutes these rows among
themselves. Equal values therefore get equal pseudonyms in every document, different values different
ones, and a pseudonym passes the same validation as the value did. Nothing is shuffled or collected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.text import bind

ROUNDS = 8  # even, so that both halves end where they began
FIRST_DAY, DAYS = "1900-01-01", (17, 4297)  # 17 * 4297 days reach to the end of 2099

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
# A quotation mark before a name is no part of it, an apostrophe inside is.
EMAIL = r"(?<![\p{L}\p{N}_.%+-])(?<![\p{L}\p{N}]')[\p{L}\p{N}_.%+-][\p{L}\p{M}\p{N}_.%+'-]*+@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+"
IP = rf"(?<![\w.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\w|\.\d)"
_HEX = "[0-9A-Fa-f]{1,4}"
# Whole, or with :: for a run of zeros; a digit is asked for, since names in programs also hold ::.
IP6 = rf"(?<![\w:.])(?=[0-9A-Fa-f]{{0,4}}:[0-9A-Fa-f:]*)(?=[A-Fa-f:]*\d)(?:(?:{_HEX}:){{7}}{_HEX}|(?:{_HEX}(?::{_HEX}){{0,5}})?::{_HEX}(?::{_HEX}){{0,5}})(?![\w:])"
_GROUP = r"(?: (?=[A-Z]{0,3}\d)[A-Z0-9]{4})"
IBAN = rf"(?<!\w)[A-Z]{{2}}\d\d(?:[A-Z0-9]{{11,30}}| [A-Z0-9]{{4}}{_GROUP}{{2,6}}(?: \d{{1,3}})?)(?!\w)"
ISO_DATE = r"(?<![\w-])(?:19|20)\d\d-\d\d-\d\d(?![\w-])"
SLASH_DATE = r"(?<![\w/])\d{1,2}/\d{1,2}/(?:19|20)\d\d(?![\w/])"
SOCIAL = r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-])"
EXTENSION = r" ?(?:x|ext\.?) ?\d{1,5}"
PHONE = rf"(?<![\w+])(?:\+\d{{1,3}}[ .-]?)?(?:\(\d{{3}}\) ?|\d{{3}}[ .-])\d{{3}}[ .-]\d{{4}}(?:{EXTENSION})?(?![\w-])"
PLAIN_PHONE = r"(?<![\w.+-])[2-9]\d{9}(?![\w-]|\.\d)"
PLUS_PHONE = r"(?<![\w+])\+\d{1,3}(?:[ .-]?\d){7,12}(?!\w)"
# Unbroken, or in the groups printed on cards. A group of three or four digits after 4-4-4-4 may belong
# to the card or be a number beside it, which the checksum tells.
_FOURS = r"\d{4}(?:[ -]\d{4}){3}"
_BESIDE = r"[ -]\d{3}(?![\w-]|[ .]\d)|[ -]\d{4}(?![\w-]|\.\d| \d{4})"
CARD = rf"(?<![\w-])(?:\d{{13,19}}|{_FOURS}(?:{_BESIDE})?|\d{{4}}[ -]\d{{6}}[ -]\d{{4,5}}|\d{{4}}(?:[ -]\d{{3}}){{3}}|\d{{6}}[ -]\d{{13}})(?![\w-])"
PATTERNS = {
    "email": EMAIL,
    "ip": IP,
    "ip6": IP6,
    "iban": IBAN,
    "iso_date": ISO_DATE,
    "slash_date": SLASH_DATE,
    "social_security": SOCIAL,
    "phone": f"{PHONE}|{PLUS_PHONE}|{PLAIN_PHONE}",
    "card": CARD,
}
ANY = "|".join(PATTERNS.values())
# First and last character of each alphabet within which characters are permuted.
ALPHABETS = ("09", "az", "AZ", "àö", "ÀÖ", "øÿ", "ØÞ", "ая", "АЯ", "αω")


def feistel(values: Column, sizes: Column, key: str) -> Column:
    """Permute ``values``, where each lies between 0 and its entry in ``sizes``, less one.

    In each round one half is shifted by amounts that the key and the other half decide.
    """
    symbols = F.zip_with(values, sizes, lambda v, n: F.struct(v.cast("bigint").alias("v"), n.cast("bigint").alias("n")))
    half = lambda s: F.floor(F.size(s) / 2).cast("int")

    def turn(state: Column, step: Column) -> Column:
        other = F.array_join(F.transform(state["b"], lambda s: s["v"].cast("string")), ",")
        digest = F.sha2(F.concat_ws("|", F.lit(key), step.cast("string"), other), 256)
        shifted = bind(
            digest,
            lambda d: F.transform(
                state["a"], lambda s, i: F.struct(F.pmod(s["v"] + F.pmod(F.xxhash64(d, i), s["n"]), s["n"]).alias("v"), s["n"].alias("n"))
            ),
        )
        return F.struct(state["b"].alias("a"), shifted.alias("b"))

    start = bind(symbols, lambda s: F.struct(F.slice(s, F.lit(1), half(s)).alias("a"), F.slice(s, half(s) + 1, F.size(s)).alias("b")))
    steps = F.array(*[F.lit(i) for i in range(ROUNDS)])
    return F.aggregate(steps, start, turn, lambda end: F.transform(F.concat(end["a"], end["b"]), lambda s: s["v"]))


def _characters(part: Column, key: str) -> Column:
    """Digits become digits and letters letters of the same alphabet and case; other characters stay."""

    def by_alphabet(c: Column, value: Callable[[str], int]) -> Column:
        found = F.lit(None).cast("int")
        for ends in reversed(ALPHABETS):
            found = F.when(c.between(*ends), value(ends)).otherwise(found)
        return found

    first = lambda c: by_alphabet(c, lambda ends: ord(ends[0]))
    size = lambda c: F.coalesce(by_alphabet(c, lambda ends: ord(ends[1]) - ord(ends[0]) + 1), F.lit(1))
    character = lambda n: F.decode(F.unhex(F.lpad(F.hex(n), 4, "0")), "UTF-16BE")

    def permuted(chars: Column) -> Column:
        values = F.transform(chars, lambda c: F.coalesce(F.ascii(c) - first(c), F.lit(0)))
        new = feistel(values, F.transform(chars, size), key)
        return F.array_join(F.zip_with(chars, new, lambda c, v: F.coalesce(character(first(c) + v), c)), "")

    return bind(F.split(part, ""), permuted)


def _email(value: Column, key: str) -> Column:
    """The name is permuted; the domain says who runs the mail server and stays."""
    name = F.substring_index(value, "@", 1)
    return F.concat(_characters(name, key), F.substr(value, F.char_length(name) + 1))


def _ip(value: Column, key: str) -> Column:
    parts = F.split(value, r"\.").cast("array<bigint>")
    return F.array_join(feistel(parts, F.array_repeat(F.lit(256), 4), key).cast("array<string>"), ".")


def _ip6(value: Column, key: str) -> Column:
    """Each hexadecimal digit becomes another; colons stay."""
    digits = F.split(F.lower(value), "")
    numbers = F.transform(digits, lambda c: F.coalesce(F.conv(F.when(c != ":", c), 16, 10).cast("bigint"), F.lit(0)))
    new = feistel(numbers, F.transform(digits, lambda c: F.when(c == ":", 1).otherwise(16)), key)
    return F.array_join(F.zip_with(digits, new, lambda c, v: F.when(c == ":", c).otherwise(F.lower(F.hex(v)))), "")


def _rest_of_97(number: Column) -> Column:
    """What is left of an account number after division by 97, where A to Z stand for 10 to 35."""
    digit = lambda c: F.conv(c, 36, 10).cast("int")
    step = lambda rest, c: (rest * F.when(c.between("0", "9"), 10).otherwise(100) + digit(c)) % 97
    return F.aggregate(F.split(number, ""), F.lit(0), step)


def _iban(value: Column, key: str) -> Column:
    """The country stays, the account is permuted and gets its own check digits; NULL if the value's
    own are wrong."""

    def renewed(plain: Column) -> Column:
        country, account = F.left(plain, F.lit(2)), F.substr(plain, F.lit(5))
        check = lambda new: F.lpad((98 - _rest_of_97(F.concat(new, country, F.lit("00")))).cast("string"), 2, "0")
        right = _rest_of_97(F.concat(account, F.left(plain, F.lit(4)))) == 1
        return F.when(right, bind(_characters(account, key), lambda new: F.concat(country, check(new), new)))

    new = bind(F.replace(value, F.lit(" ")), renewed)
    return F.when(value.contains(" "), F.rtrim(F.regexp_replace(new, "(.{4})", "$1 "))).otherwise(new)


def _date(value: Column, key: str, layout: str) -> Column:
    """Another day of 1900 to 2099; NULL if the calendar has no such day."""
    day = F.date_diff(F.try_to_timestamp(value, F.lit(layout)).cast("date"), F.lit(FIRST_DAY).cast("date"))
    new = feistel(F.array(F.floor(day / DAYS[1]), day % DAYS[1]), F.array(*map(F.lit, DAYS)), key)
    moved = F.date_add(F.lit(FIRST_DAY).cast("date"), (F.get(new, F.lit(0)) * DAYS[1] + F.get(new, F.lit(1))).cast("int"))
    return F.when(day.isNotNull(), F.date_format(moved, layout))


def _slash_date(value: Column, key: str) -> Column:
    """Read with the day first, or else with the month first; two digits each if the value has them."""
    new = F.coalesce(_date(value, key, "d/M/yyyy"), _date(value, key, "M/d/yyyy"))
    return F.when(value.rlike(r"^\d\d/\d\d/"), F.regexp_replace(new, r"(?<!\d)(\d)(?=/)", "0$1")).otherwise(new)


def _social(value: Column, key: str) -> Column:
    """Area 001 to 899 without 666, group 01 to 99, serial 0001 to 9999."""
    area, group, serial = (F.split_part(value, F.lit("-"), F.lit(i)).cast("int") for i in (1, 2, 3))
    numbers = F.array(area - F.when(area > 666, 2).otherwise(1), group - 1, serial - 1)
    new = feistel(numbers, F.array(F.lit(898), F.lit(99), F.lit(9999)), key)
    place = lambda n: F.get(new, F.lit(n)) + 1
    area = place(0) + F.when(place(0) >= 666, 1).otherwise(0)
    return F.concat_ws("-", F.lpad(area.cast("string"), 3, "0"), F.lpad(place(1).cast("string"), 2, "0"), F.lpad(place(2).cast("string"), 4, "0"))


def _laid_out(digits: Column, layout: Column) -> Column:
    """``digits`` in the places where ``layout`` has digits."""
    place = lambda i: F.char_length(F.regexp_replace(F.left(layout, i + 1), r"\D", ""))
    put = lambda d: F.transform(F.split(layout, ""), lambda c, i: F.when(c.between("0", "9"), F.substr(d, place(i), F.lit(1))).otherwise(c))
    return F.array_join(bind(digits, put), "")


def _phone(value: Column, key: str) -> Column:
    """The country code stays; separators take no part, so each way to write a number is linked, with
    an extension or without."""
    code = F.regexp_extract(value, r"^\+\d{1,3}(?!\d)", 0)
    extension = F.regexp_extract(value, f"{EXTENSION}$", 0)
    rest = F.substr(value, F.char_length(code) + 1, F.char_length(value) - F.char_length(code) - F.char_length(extension))
    moved = lambda part: _laid_out(_characters(F.regexp_replace(part, r"\D", ""), key), part)
    return F.concat(code, moved(rest), F.when(extension != "", moved(extension)).otherwise(""))


def _checksum_right(digits: Column) -> Column:
    """Whether a number passes the Luhn checksum of payment cards."""
    return F.call_function("luhn_check", digits)


def _card_start(value: Column) -> Column:
    """Where the card starts in a match of ``CARD``: after a number of four digits, or at once.

    If both readings have a right checksum, the first digit decides: most cards begin with 3 to 6.
    """
    right = lambda v: _checksum_right(F.regexp_replace(v, r"\D", ""))
    second = value.rlike(rf"^{_FOURS}[ -]\d{{4}}$") & right(F.substr(value, F.lit(6)))
    second = second & ~(right(F.left(value, F.lit(19))) & value.rlike("^[3-6]"))
    return F.when(second, 6).otherwise(1)


def _card_length(value: Column) -> Column:
    """How long the card is that ``value`` starts with: 4-4-4-4 if that has a right checksum."""
    fours = value.rlike(rf"^{_FOURS}[ -]") & _checksum_right(F.regexp_replace(F.left(value, F.lit(19)), r"\D", ""))
    return F.when(fours, 19).otherwise(F.char_length(value))


def _card(value: Column, key: str) -> Column:
    """All digits but the last are permuted and the last makes the checksum right again; NULL if
    the value's own checksum is wrong."""
    digits = F.regexp_replace(value, r"\D", "")
    checked = lambda body: F.filter(F.array(*[F.lit(str(d)) for d in range(10)]), lambda d: _checksum_right(F.concat(body, d)))
    body = _characters(F.left(digits, F.char_length(digits) - 1), key)
    new = bind(body, lambda b: F.concat(b, F.get(checked(b), F.lit(0))))
    return F.when(_checksum_right(digits), _laid_out(new, value))


def _replacement(match: Column, key: str) -> Column:
    """``kind``, ``value`` as found and its ``pseudonym``, NULL where validation fails; ``before`` and
    ``after`` hold numbers matched beside a card."""
    card = match.rlike(f"^(?:{CARD})$")

    def parts(start: Column) -> Column:
        rest = F.substr(match, start)
        length = F.when(card, _card_length(rest)).otherwise(F.char_length(rest))
        before, after = F.left(match, start - 1), F.substr(rest, length + 1)
        return bind(F.left(rest, length), lambda value: _pseudonym(value, key, before, after))

    return bind(F.when(card, _card_start(match)).otherwise(1), parts)


def _pseudonym(value: Column, key: str, before: Column, after: Column) -> Column:
    makers = {
        "email": _email,
        "ip": _ip,
        "ip6": _ip6,
        "iban": _iban,
        "iso_date": lambda v, k: _date(v, k, "yyyy-MM-dd"),
        "slash_date": _slash_date,
        "social_security": _social,
        "phone": _phone,
        "card": _card,
    }
    kind, new = F.lit(None).cast("string"), F.lit(None).cast("string")
    for name, pattern in reversed(PATTERNS.items()):
        whole = value.rlike(f"^(?:{pattern})$")
        kind = F.when(whole, name).otherwise(kind)
        # Each kind has its own permutation.
        new = F.when(whole, makers[name](value, f"{name}|{key}")).otherwise(new)
    return F.struct(kind.alias("kind"), value.alias("value"), new.alias("pseudonym"), before.alias("before"), after.alias("after"))


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``row`` (the input's columns), ``text`` with pseudonyms, and ``found``: their kinds and
    pseudonyms in text order.

    Emails, IP addresses, dates of 1900 to 2099, social security numbers, phone numbers, payment cards
    and international bank account numbers count. Ten digits in one run are a phone number unless they
    begin with 0 or 1. What only looks like a value (a wrong checksum, a 30 February) stays as it is.
    NULL text stays NULL with nothing found; texts may have any length, repeated rows are replaced
    alike and an empty table gives no rows. Whoever holds ``key`` can compute the pseudonym of a
    value, so keep it as secret as the texts; the same key links runs.
    """
    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    values = F.regexp_extract_all(docs[text], F.lit(ANY), F.lit(0))
    new = F.transform(values, lambda v: _replacement(v, key))
    # Held in an array and exploded, so that the replacements are computed once.
    read = docs.select(row, docs[text].alias("text"), F.explode(F.array(new)).alias("new"))
    between = F.split("text", ANY)
    inserted = F.transform("new", lambda x: F.concat(x["before"], F.coalesce(x["pseudonym"], x["value"]), x["after"]))
    joined = F.array_join(F.flatten(F.zip_with(between, inserted, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    valid = F.filter("new", lambda x: x["pseudonym"].isNotNull())
    return read.select(
        "row",
        F.when(F.size("new") > 0, joined).otherwise(F.col("text")).alias("text"),
        F.coalesce(F.transform(valid, lambda x: F.struct(x["kind"], x["pseudonym"])), F.array()).alias("found"),
    )
