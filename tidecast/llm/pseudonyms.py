"""Format-preserving pseudonyms for personal data, built from column expressions only.

Card numbers, bank accounts, phone numbers, IPv4 addresses, dates, mail addresses
and access keys are found by pattern and validated.  Each is then permuted within its own
format by a keyed Feistel network, so that equal values get equal pseudonyms in
every document, different values different ones, and the text keeps its form:
a card number keeps a right check digit, a date stays a date of the calendar.
Of cards, accounts and phone numbers only the bare characters count, so one number
has one pseudonym however it is spaced, and a phone number also with or without its country code.
Dates are found with the year, month or day first if all parts are digits and the
year has four.  Phone numbers are found with a country code, or in the national
forms of North America, Germany, France and Spain.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm.fingerprints import _let
from tidecast.session import shared_dir
from tidecast.sources.tables import read_if_written

ROUNDS = 8

MAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
SECRET = r"AKIA[0-9A-Z]{16}|(?i:password|passwd|token|secret|api_key) ?[=:] ?\"?[A-Za-z0-9_+/-]{8,}"
PHONE = "|".join((
    r"\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}",
    r"\+\d{1,3}[ .-]?(?:\(0\)[ ]?)?\d(?:[ .-]?\d\d){4}",
    r"\+\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,3}",
    r"(?:\(\d{3}\) ?|[2-9]\d\d[ .-])\d{3}[ .-]\d{4}",
    r"0[1-9](?:[ .-]\d\d){4}",
    r"(?:\(0[1-9]\d{0,3}\) ?|0[1-9]\d{1,3} ?[ /-] ?)(?:\d{5,8}|\d{3,4}[ -]\d{3,5})",
    r"0[1-9]\d{8,10}",
    r"[6-9]\d\d(?![ .]\d{3}[ .]000)(?:[ .-]\d{3}){2}|[6-9]\d\d(?:[ .-]\d\d){3}"))
#: Country calling codes: one digit, two, or else three.
COUNTRY = r"(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
ACCOUNT = r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
ADDRESS = r"(?:\d{1,3}\.){3}\d{1,3}"
_YEAR, _MONTH, _DAY = r"(?:19|20)\d\d", "(?:1[0-2]|0?[1-9])", r"(?:3[01]|[12]\d|0?[1-9])"
DATE = "|".join(f"{_YEAR}{m}{_MONTH}{m}{_DAY}|{_DAY}{m}{_MONTH}{m}{_YEAR}|{_MONTH}{m}{_DAY}{m}{_YEAR}"
                for m in ("-", "/", r"\."))
_END = r"(?![-/.]?\d)"
# Unbroken digits, or the groups printed on cards.  More groups of four may belong to a second number.
CARD = (r"\d{13,19}|\d{4}[ -]\d{6}[ -]\d{4,5}|\d{4}(?:-\d{4}){3}(?:-\d{3})?"
        rf"|\d{{4}}(?: \d{{4}}){{2}} \d{{4}}(?: \d{{4}}{_END}(?! \d{{5}}))*(?: \d{{3}}{_END}(?! \d))?")
_PATTERN = (rf"{MAIL}|{SECRET}|(?<![A-Za-z0-9]){ACCOUNT}(?![A-Za-z0-9])|(?=[\d+(])(?<![\d.])(?:{DATE}|{PHONE}|{ADDRESS}|{CARD})(?![\d]|\.\d)")
_FIRST_DAY = "1900-01-01"
_DATE_SIDE = 270  # 270 * 270 days from the first day reach into 2099


def _digest(key: str, *parts: Column | str) -> Column:
    """A keyed number from 0 to 2**60 - 1."""
    text = F.concat_ws("|", F.lit(key), *[p.cast("string") if isinstance(p, Column) else F.lit(p) for p in parts])
    return F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("long")


def permute_number(value: Column, side: int, key: str) -> Column:
    """A permutation of the numbers from 0 to ``side * side - 1``."""
    start = F.struct(F.floor(value / side).cast("long").alias("l"), F.pmod(value.cast("long"), F.lit(side)).alias("r"))
    done = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, lambda s, i: F.struct(
        s["r"].alias("l"), F.pmod(s["l"] + _digest(key, i, s["r"]), F.lit(side)).alias("r")))
    return _let(done, lambda s: s["l"] * side + s["r"])


def _shift(text: Column, by: Column) -> Column:
    """``text`` with each letter and digit moved on within its own kind, by hex digits of ``by``."""
    def move(c: Column, i: Column) -> Column:
        step = F.conv(F.substring(by, F.pmod(i * 3, F.lit(61)) + 1, F.lit(3)), 16, 10).cast("int")
        def within(first: str, size: int) -> Column:
            return F.char(F.pmod(F.ascii(c) - ord(first) + step, F.lit(size)) + ord(first))
        return (F.when(c.between("0", "9"), within("0", 10)).when(c.between("a", "z"), within("a", 26))
                .when(c.between("A", "Z"), within("A", 26)).otherwise(c))
    return F.array_join(F.transform(F.filter(F.split(text, ""), lambda c: c != ""), move), "")


def permute_characters(value: Column, key: str) -> Column:
    """A permutation of the texts with the same kind of character at each place.

    The halves take turns: one is shifted by a keyed digest of the other.
    """
    half = F.floor(F.char_length(value) / 2).cast("int")
    start = F.struct(F.substring(value, F.lit(1), half).alias("l"),
                     F.substring(value, half + 1, F.char_length(value)).alias("r"))

    def turn(s: Column, i: Column) -> Column:
        by = F.sha2(F.concat_ws("|", F.lit(key), i.cast("string"), s["r"]), 256)
        back = F.sha2(F.concat_ws("|", F.lit(key), i.cast("string"), s["l"]), 256)
        return F.when(i % 2 == 0, F.struct(_shift(s["l"], by).alias("l"), s["r"].alias("r"))).otherwise(
            F.struct(s["l"].alias("l"), _shift(s["r"], back).alias("r")))

    done = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)
    return _let(done, lambda s: F.concat(s["l"], s["r"]))


def _respaced(value: Column, kind: str, new: Column) -> Column:
    """``value`` with its characters of ``kind`` replaced by those of ``new``, in order."""
    def place(c: Column, i: Column) -> Column:
        at = F.char_length(F.regexp_replace(F.substring(value, F.lit(1), i + 1), f"[^{kind}]", ""))
        return F.when(c.rlike(f"[{kind}]"), F.substring(new, at, F.lit(1))).otherwise(c)
    return F.array_join(F.transform(F.filter(F.split(value, ""), lambda c: c != ""), place), "")


def _luhn_sum(digits: Column) -> Column:
    """The check sum of digits whose last one is a check digit."""
    n = F.char_length(digits)
    return F.aggregate(F.sequence(F.lit(1), n), F.lit(0), lambda s, i: s + _let(
        F.substring(digits, i, F.lit(1)).cast("int") * F.when((n - i) % 2 == 1, 2).otherwise(1),
        lambda d: F.when(d > 9, d - 9).otherwise(d)))


def _is_card(value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return F.char_length(digits).between(13, 19) & (_luhn_sum(digits) % 10 == 0)


def _numbers(value: Column) -> Column:
    """Groups of digits, each with the separator before it; those that make up a card number are joined."""
    def add(done: Column, group: Column) -> Column:
        def joined(groups: Column) -> Column:
            def last(n: int) -> Column:
                return F.array_join(F.slice(groups, F.greatest(F.size(groups) - n + 1, F.lit(1)), F.lit(n)), "")
            out = groups
            for n in (5, 3, 4):
                out = F.when((F.size(groups) >= n) & _let(last(n), lambda v: v.rlike("^[ -]?[2-6]") & _is_card(v)),
                             F.concat(F.slice(groups, F.lit(1), F.greatest(F.size(groups) - n, F.lit(0))),
                                      F.array(last(n)))).otherwise(out)
            return out
        return _let(F.concat(done, F.array(group)), joined)
    return F.aggregate(F.split(value, "(?=[ -])"), F.array().cast("array<string>"), add)


def _card(value: Column, key: str) -> Column:
    """All digits but the last permuted, the last made to fit; not a card number: as it is."""
    def replace(v: Column) -> Column:
        digits = F.regexp_replace(v, "[^0-9]", "")
        body = permute_characters(F.substring(digits, F.lit(1), F.char_length(digits) - 1), key)
        return _respaced(v, "0-9", _let(body, lambda b: F.concat(b, F.pmod(
            F.lit(10) - _luhn_sum(F.concat(b, F.lit("0"))) % 10, F.lit(10)).cast("string"))))

    def number(v: Column) -> Column:
        mark = F.regexp_extract(v, "^[ -]?", 0)
        return F.when(_is_card(v), F.concat(mark, replace(F.regexp_replace(v, "^[ -]", "")))).otherwise(v)
    return F.array_join(F.transform(_numbers(value), number), "")


def _remainder(account: Column) -> Column:
    """What an account number leaves by 97, its first four characters last and letters as 10 to 35."""
    moved = F.concat(F.substring(account, F.lit(5), F.char_length(account)), F.substring(account, 1, 4))
    return F.aggregate(F.filter(F.split(moved, ""), lambda c: c != ""), F.lit(0), lambda r, c: F.when(
        c.between("0", "9"), r * 10 + c.cast("int")).otherwise(r * 100 + F.ascii(c) - 55) % 97)


def _account(value: Column, key: str) -> Column:
    """All but the country permuted, the check digits made to fit; a wrong check sum: as it is."""
    def replace(bare: Column) -> Column:
        country = F.substring(bare, 1, 2)
        body = permute_characters(F.substring(bare, F.lit(5), F.char_length(bare)), key)
        new = _let(body, lambda b: F.concat(country, F.lpad(
            (F.lit(98) - _remainder(F.concat(country, F.lit("00"), b))).cast("string"), 2, "0"), b))
        return F.when(_remainder(bare) == 1, _respaced(value, "A-Z0-9", new)).otherwise(value)
    return _let(F.replace(value, F.lit(" "), F.lit("")), replace)


def _phone(value: Column, key: str) -> Column:
    """The national number permuted but for its first digit; country code and a zero before it stay."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    code = F.regexp_extract(value, rf"^\+({COUNTRY})", 1)
    national = F.regexp_replace(F.substring(digits, F.char_length(code) + 1, F.char_length(digits)), "^0+", "")
    return _let(national, lambda n: _respaced(value, "0-9", F.concat(
        F.substring(digits, F.lit(1), F.char_length(digits) - F.char_length(n) + 1),
        permute_characters(F.substring(n, F.lit(2), F.char_length(n)), key))))


def _address(value: Column, key: str) -> Column:
    """An IPv4 address permuted among all addresses; a part over 255: as it is."""
    parts = F.transform(F.split(value, r"\."), lambda x: x.cast("long"))
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda s, x: s * 256 + x)
    new = _let(permute_number(number, 1 << 16, key), lambda n: F.concat_ws(".", *[
        F.shiftright(n, s).bitwiseAND(255).cast("string") for s in (24, 16, 8, 0)]))
    return F.when(F.array_max(parts) <= 255, new).otherwise(value)


def _date(value: Column, key: str) -> Column:
    """A date permuted among the days from 1900 to 2099 in its own format; no such day: as it is.

    With the year last, the day comes first unless only the month can.  A date
    with the month first is permuted until that shows again, so that no two
    dates get the same text.
    """
    def replace(parts: Column) -> Column:
        year_first = F.char_length(parts[0]) == 4
        month_first = ~year_first & (parts[1].cast("int") > 12)
        year = F.when(year_first, parts[0]).otherwise(parts[2])
        month = F.when(month_first, parts[0]).otherwise(parts[1])
        day = F.when(year_first, parts[2]).when(month_first, parts[1]).otherwise(parts[0])
        first = F.lit(_FIRST_DAY).cast("date")
        start = F.datediff(F.try_to_date(F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0")),
                                         "yyyy-MM-dd"), first).cast("long")
        # Two in five days of the range are no possible end; 200 steps reach one.
        steps = F.sequence(F.lit(1), F.when(month_first, 200).otherwise(1))

        def is_end(n: Column) -> Column:
            return n.between(0, _DATE_SIDE**2 - 1) & (~month_first | (F.dayofmonth(F.date_add(first, n.cast("int"))) > 12))

        moved = F.aggregate(steps, F.struct(start.alias("n"), F.lit(False).alias("done")), lambda s, _: F.when(
            s["done"], s).otherwise(_let(permute_number(s["n"], _DATE_SIDE, key), lambda n: F.struct(
                n.alias("n"), is_end(n).alias("done")))))
        mark = F.regexp_extract(value, "[./-]", 0)
        short = F.array_min(F.transform(parts, F.char_length)) == 1

        def written(new: Column) -> Column:
            y, m, d = (F.date_format(new, f) for f in ("yyyy", "MM", "dd"))
            m, d = (F.when(short, F.regexp_replace(x, "^0", "")).otherwise(x) for x in (m, d))
            return (F.when(year_first, F.concat(y, mark, m, mark, d)).when(month_first, F.concat(m, mark, d, mark, y))
                    .otherwise(F.concat(d, mark, m, mark, y)))

        return F.when(start.between(0, _DATE_SIDE**2 - 1),
                      _let(F.date_add(first, moved["n"].cast("int")), written)).otherwise(value)
    return _let(F.split(value, "[./-]"), replace)


def _after(value: Column, start: str, key: str) -> Column:
    """``value`` with what follows the pattern ``start`` permuted."""
    head = F.regexp_extract(value, f"^(?:{start})", 0)
    return F.concat(head, permute_characters(F.substring(value, F.char_length(head) + 1, F.char_length(value)), key))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value found by the pattern."""
    mail = F.concat(permute_characters(F.substring_index(value, "@", 1), key), F.lit("@"),
                    F.substring_index(value, "@", -1))
    return (F.when(value.contains("@"), mail)
            .when(value.rlike(f"^(?:{SECRET})$"), _after(value, r"AKIA|[A-Za-z_]+ ?[=:] ?\"?", key))
            .when(value.rlike(f"^(?:{DATE})$"), _date(value, key))
            .when(value.rlike(f"^(?:{ADDRESS})$"), _address(value, key))
            .when(value.rlike(f"^(?:{ACCOUNT})$"), _account(value, key))
            .when(value.rlike(f"^(?:{PHONE})$"), _phone(value, key))
            .otherwise(_card(value, key)))


def pseudonymise(text: Column, key: str) -> Column:
    """A struct of the text with pseudonyms in place of personal data, and how many were found.

    A null text stays null.  Texts without a match are passed on as they are.
    """
    found = F.regexp_extract_all(text, F.lit(_PATTERN), F.lit(0))
    between = F.split(text, _PATTERN, -1)
    parts = F.zip_with(between, F.transform(found, lambda v: pseudonym(v, key)),
                       lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    return F.when(text.rlike(_PATTERN), F.struct(F.array_join(parts, "").alias("text"), F.size(found).alias("found"))
                  ).otherwise(F.struct(text.alias("text"), F.lit(0).alias("found")))


def private_key(spark: SparkSession) -> str:
    """The key of the setting ``tidecast.pseudonym.key``, or else one that is drawn once for the shared folder.

    Whoever has it can undo the pseudonyms, so protect the folder like the data.
    """
    key = spark.conf.get("tidecast.pseudonym.key", None)
    if key:
        return key
    path = f"{shared_dir(spark)}/pseudonym-key"
    if read_if_written(spark, path) is None:
        spark.createDataFrame([(secrets.token_hex(32),)], "key string").coalesce(1).write.mode("ignore").parquet(path)
    return spark.read.parquet(path).agg(F.min("key")).first()[0]


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ``documents`` table under pseudonyms: ``doc_id``, ``text``, ``found``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return docs.select("doc_id", pseudonymise(F.col("text"), private_key(spark)).alias("p")).select(
        "doc_id", "p.text", "p.found")
