"""Pseudonyms for personal numbers, dates and addresses in texts.

A value is replaced by another valid value of the same format: card numbers
keep their length and a right check digit, network addresses stay in range, and
dates stay dates. Each format is permuted by a Feistel network whose rounds add
keyed hashes, so with one key equal values get equal pseudonyms in every
document, different values stay different, and the key alone leads back.
All work is done by built-in functions of Spark.

Found are phone numbers with a country code, and national ones as written in
North America, Germany, Britain, France and Spain; dates as year-month-day or
day-month-year with four-digit years; card numbers in groups of four or 4-6-5;
and IBANs. Dates with the month first are read as day-month-year, and stay if
that is no date. Numbers that fail their check digits stay too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 5  # each changes both halves
# Days from 1900-01-01 to 2100-01-01 are 150 * 487, so a day is a pair of numbers.
FIRST_DAY, DAY_HALVES = "1900-01-01", (150, 487)
EMAIL = r"(?<![\w.+%-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++){1,126}"
COUNTRY = (r"(?:\+|00)(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})")
# What follows a country code or a leading zero: pairs, three groups, or an area and a number.
_GROUPS = (r"(?:[1-9](?:[ .-]?[0-9]{2}){4}|[1-9][0-9]{2}(?:[ .-][0-9]{2,3}){2,3}"
           r"|[1-9][0-9]{1,4}\)?[ ./-]{1,3}[0-9]{3,4}[ -][0-9]{3,5}"
           r"|[1-9][0-9]{1,4}\)?[ ./-]{0,3}[0-9]{4,9})(?![0-9])")
PHONE = "|".join([
    r"\+[0-9]{1,3}[ .-]?\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9])",
    rf"(?<![0-9]){COUNTRY}[ ./-]?(?:\(0\) ?)?\(?{_GROUPS}",
    r"\([2-9][0-9]{2}\) ?[0-9]{3}[ .-]?[0-9]{4}(?![0-9])",
    r"(?<![0-9.,-])[2-9][0-9]{2}[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])",
    rf"(?<![0-9.,/-])\(?0{_GROUPS}",
    r"(?<![0-9.,-])(?<![0-9] )[6-9][0-9]{2}(?:(?: [0-9]{3}){2}|(?:[ .-][0-9]{2}){3})(?![ .,-]?[0-9])"])
ADDRESS = r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.?[0-9])"
DATE = r"(?<![0-9-])[0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9-])"
DAY_FIRST = (r"(?<![0-9./-])[0-3]?[0-9](?:\.[01]?[0-9]\.|/[01]?[0-9]/|-[01]?[0-9]-)[0-9]{4}"
             r"(?![0-9/-]|\.[0-9])")
SOCIAL = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
CARD = (r"(?<![0-9])(?:[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7}|3[0-9]{3}[ -][0-9]{6}[ -][0-9]{4,5})"
        r"(?![0-9])")
# Countries by the length of their IBANs, which a following word must not extend.
IBAN_SIZES = {
    15: "NO", 16: "BE", 18: "DK|FI|FO|GL|NL", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|XK",
    21: "CH|HR|LI|LV", 22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "PT", 26: "IS|TR", 27: "FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|PL|SV", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU", 31: "MT|SC"}
IBAN = (r"(?<![A-Za-z0-9])(?=[A-Z]{2}[0-9]{2})(?:" + "|".join(
    f"(?:{names})[0-9]{{2}}(?:[ -]?[A-Z0-9]){{{size - 4}}}" for size, names in IBAN_SIZES.items())
    + r")(?![A-Za-z0-9])")
PRIVATE = "|".join([EMAIL, IBAN, rf"(?=[0-9+(])(?:{'|'.join([DATE, DAY_FIRST, ADDRESS, SOCIAL, PHONE, CARD])})"])


def _hash(key: Column, kind: str, turn: Column, half: Column) -> Column:
    """A keyed hash of half a value, as hexadecimal text."""
    return F.sha2(F.concat_ws("|", key, F.lit(kind), turn.cast("string"), half.cast("string")), 256)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _luhn(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def _number(hexadecimal: Column) -> Column:
    return F.conv(hexadecimal, 16, 10).cast("long")


def permute(left: Column, right: Column, sizes: tuple[Column, Column], key: Column,
            kind: str) -> Column:
    """The permuted pair (``left``, ``right``) of longs below ``sizes``."""
    def turn(pair: Column, i: Column) -> Column:
        new_left = F.pmod(pair["left"] + _number(F.substring(_hash(key, kind, i, pair["right"]), 1, 14)),
                          sizes[0])
        new_right = F.pmod(pair["right"] + _number(F.substring(_hash(key, kind, -i, new_left), 1, 14)),
                           sizes[1])
        return F.struct(new_left.alias("left"), new_right.alias("right"))

    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)


def permute_digits(digits: Column, key: Column, kind: str, first: int = 0) -> Column:
    """A text of 2 to 36 digits as another one of the same length.

    With ``first`` = 1, numbers that do not begin with 0 are permuted among themselves.
    """
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    ten = F.lit(10).cast("double")
    lowest = F.pow(ten, half - 1).cast("long") * first
    pair = permute(F.left(digits, half).cast("long") - lowest, F.right(digits, rest),
                   (F.pow(ten, half).cast("long") - lowest, F.pow(ten, rest).cast("long")), key, kind)
    return _with(pair, lambda p: F.concat(F.lpad((p["left"] + lowest).cast("string"), half, F.lit("0")),
                                          F.lpad(p["right"].cast("string"), rest, F.lit("0"))))


def permute_letters(text: Column, key: Column, kind: str) -> Column:
    """ASCII letters and digits of a text changed within their class, all else kept."""
    def shifted(half: Column, other: Column, turn: Column) -> Column:
        def move(char: Column, i: Column) -> Column:
            code = F.ascii(char)
            step = _number(F.substr(_hash(key, kind, turn, other), F.pmod(i, F.lit(16)) * 4 + 1,
                                    F.lit(4))).cast("int")
            within = lambda first, size: F.char(first + F.pmod(code - first + step, F.lit(size)))
            return (F.when(code.between(48, 57), within(48, 10))
                    .when(code.between(65, 90), within(65, 26))
                    .when(code.between(97, 122), within(97, 26)).otherwise(char))
        return F.array_join(F.transform(F.split(half, ""), move), "")

    def turn(pair: Column, i: Column) -> Column:
        new_left = shifted(pair["left"], pair["right"], i)
        return F.struct(new_left.alias("left"), shifted(pair["right"], new_left, -i).alias("right"))

    half = F.floor(F.length(text) / 2).cast("int")
    start = F.struct(F.left(text, half).alias("left"),
                     F.right(text, F.length(text) - half).alias("right"))
    pair = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)
    return _with(pair, lambda p: F.concat(p["left"], p["right"]))


def _fill(shape: Column, digits: Column, replaced: str = "[0-9]") -> Column:
    """``shape`` with its digits replaced by ``digits``, in order."""
    gaps = F.split(shape, replaced, -1)
    return F.array_join(F.zip_with(gaps, F.split(digits, ""), lambda gap, digit:
                                   F.concat(gap, F.coalesce(digit, F.lit("")))), "")


def _rest_97(text: Column) -> Column:
    """The rest by 97 of digits and capital letters, A counting as 10."""
    def step(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code < 65, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)
    return F.aggregate(F.split(text, ""), F.lit(0), step)


def _iban(value: Column, key: Column) -> Column:
    """An IBAN of the same country with right check digits; a wrong one stays."""
    plain = F.regexp_replace(value, "[ -]", "")
    country, account = F.left(plain, F.lit(2)), F.substr(plain, F.lit(5))
    new = _with(permute_letters(account, key, "iban"), lambda a: F.concat(
        country, F.lpad((98 - _rest_97(F.concat(a, country, F.lit("00")))).cast("string"), 2, "0"), a))
    return F.when(_rest_97(F.concat(account, F.left(plain, F.lit(4)))) == 1,
                  _fill(value, new, "[A-Z0-9]")).otherwise(value)


def _phone(value: Column, key: Column) -> Column:
    """A phone number with the same country code and leading zeros."""
    head = F.regexp_extract(value, f"^(?:{COUNTRY})?[^1-9]*", 0)
    number = F.substr(value, F.length(head) + 1)
    digits = F.regexp_replace(number, "[^0-9]", "")
    return F.when(F.length(digits) > 1, F.concat(
        head, _fill(number, permute_digits(digits, key, "phone", 1)))).otherwise(value)


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one matched value; values that are not valid stay."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    checked = lambda payload: F.concat(payload, F.element_at(F.filter(
        F.split(F.lit("0123456789"), ""), lambda d: _luhn(F.concat(payload, d))), 1))
    card = _with(permute_digits(F.left(digits, F.length(digits) - 1), key, "card"), checked)
    at = F.instr(value, "@")
    email = F.concat(permute_letters(F.left(value, at - 1), key, "email"), F.substr(value, at))
    octets = F.transform(F.split(value, r"\."), lambda x: x.cast("long"))
    part = lambda i: F.get(octets, F.lit(i))
    moved = permute(part(0) * 256 + part(1), part(2) * 256 + part(3),
                    (F.lit(65536), F.lit(65536)), key, "address")
    address = F.array_join(F.flatten(F.transform(
        F.array(moved["left"], moved["right"]),
        lambda x: F.array(F.shiftright(x, 8).cast("string"), F.pmod(x, F.lit(256)).cast("string")))), ".")
    year_first = value.rlike("^[0-9]{4}-")
    written = F.when(year_first, F.try_to_date(value, "yyyy-MM-dd")).otherwise(
        F.try_to_date(F.translate(value, ".-", "//"), "d/M/yyyy"))
    day = F.datediff(written, F.lit(FIRST_DAY).cast("date"))
    days = permute(F.floor(day / DAY_HALVES[1]), F.pmod(day, F.lit(DAY_HALVES[1])),
                   (F.lit(DAY_HALVES[0]), F.lit(DAY_HALVES[1])), key, "date")
    date = _with(days, lambda d: F.date_add(
        F.lit(FIRST_DAY).cast("date"), (d["left"] * DAY_HALVES[1] + d["right"]).cast("int")).cast("string"))
    # A day or month without its leading zero gets a pseudonym without any.
    short = value.rlike("^[0-9][./-]|[./-][0-9][./-]")
    part_of = lambda d, start: F.when(short, F.substring(d, start, 2).cast("int").cast("string")).otherwise(
        F.substring(d, start, 2))
    mark = F.regexp_extract(value, "[./-]", 0)
    day_first = _with(date, lambda d: F.concat(part_of(d, 9), mark, part_of(d, 6), mark, F.left(d, F.lit(4))))
    return (F.when(at > 0, email)
            .when(value.rlike("^[A-Z]"), _iban(value, key))
            .when(value.rlike(f"^(?:{DATE}|{DAY_FIRST})$"),
                  F.when(day.between(0, DAY_HALVES[0] * DAY_HALVES[1] - 1),
                         F.when(year_first, date).otherwise(day_first)).otherwise(value))
            .when(value.rlike(f"^{ADDRESS}$"), F.when(F.forall(octets, lambda x: x < 256), address)
                  .otherwise(value))
            .when(value.rlike("^[0-9]{3}-[0-9]{2}-[0-9]{4}$"),
                  _fill(value, permute_digits(digits, key, "social")))
            .when(value.rlike(f"^(?:{PHONE})$"), _phone(value, key))
            .when(_luhn(digits), _fill(value, card))
            .otherwise(value))


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """``doc_id``, ``text`` with pseudonyms, and ``n_values`` that were replaced.

    E-mail addresses keep their domain, phone numbers and IBANs their country. NULL
    text stays NULL with no values. Each row is treated by itself; other
    columns are not read.
    """
    secret = F.lit(key)
    rows = (docs.select("doc_id", "text", F.split("text", PRIVATE, -1).alias("gaps"),
                        F.regexp_extract_all("text", F.lit(PRIVATE), F.lit(0)).alias("found"))
            .withColumn("given", F.transform("found", lambda value: pseudonym(value, secret))))
    whole = F.array_join(F.zip_with("gaps", "given", lambda gap, value:
                                    F.concat(gap, F.coalesce(value, F.lit("")))), "")
    changed = F.size(F.filter(F.zip_with("found", "given", lambda a, b: a != b), lambda x: x))
    return rows.select("doc_id", F.when(F.size("found") == 0, F.col("text")).otherwise(whole).alias("text"),
                       F.greatest(changed, F.lit(0)).cast("long").alias("n_values"))
