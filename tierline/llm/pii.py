"""Pseudonyms for personal data that keep each value's format.

Numbers, dates and credentials are found by pattern and checked (card and account check
digits, address ranges, calendar dates).  What varies in a value is read as one number
below the count of values its format allows, and a keyed Feistel network permutes that
range.  A value thus becomes another valid value of the same format and length, and equal
values get equal pseudonyms in every document, whatever separators they are written with.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import secrets
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.tables import columns, free_name, limit_batches, load

ROUNDS = 8
#: Characters permuted together; longer values are taken in pieces of this length.
PIECE = 48

DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
FIRST_DAY, DAYS = dt.date(1900, 1, 1).toordinal(), 73049  # to the end of 2099

_WORDS = [
    r"(?P<email>(?<![\w.+%-])[\w.+%-]+(?=@[\w-]+\.[\w.-]*\w))",
    r"(?P<credential>\bAKIA[0-9A-Z]{16}\b)",
    # What a setting of such a name holds.  After a colon, which prose has too, tokens, secrets
    # and keys must hold a digit.
    r"""(?<![A-Za-z0-9])(?i:(?:password|passwd)["']?\ ?[:=]\ ?["']?(?=[^\s"',;]{6})
          | (?:token|secret|(?:api|access|secret)[_-]?key)["']?\ ?(?:=|:(?=[^\n\d]{0,40}\d))\ ?["']?(?=[^\s"',;]{8}))(?P<setting>[^\s"',;]+)""",
    r"(?P<account>\b[A-Z]{2}\d{2}(?:\ ?[A-Z0-9]{4}){2,7}(?:\ ?[A-Z0-9]{1,3})?\b)",
]
_NUMBERS = [
    r"(?P<address>\d{1,3}(?:\.\d{1,3}){3})(?!\.?\d)",
    r"(?P<date>\d{4}-\d\d-\d\d | \d\d[./]\d\d[./]\d{4})(?:(?!\w)|(?=T\d\d:))",
    r"(?P<social>\d{3}-\d\d-\d{4})(?![\w-])",
    r"(?P<card>\d(?:[ -]?\d){11,18})(?!\w)",
    r"(?:\+\d{1,3}[ .-]?)?(?P<phone>\(?\d{3}\)?[ .-]?\d{3}[ .-]\d{4})(?!\w)",
    r"\+(?P<international>[1-9]\d{0,2}(?:[ .-]?\(?\d{1,4}\)?){2,5})(?!\w)",
]
_PATTERN = re.compile("|".join([*_WORDS, rf"(?<![\w.-])(?:{'|'.join(_NUMBERS)})"]), re.X)
_KINDS = [re.compile(p, re.X) for p in _WORDS + _NUMBERS]
#: Where a value may start or end within a row of numbers.
_START, _END = re.compile(r"\+?\(?(?<!\w)\w"), re.compile(r"\w\)?(?!\w)")
#: How cards are written.  One in ten rows of digits has a valid check digit by chance, so
#: parts of a longer row count as cards only in these forms.
_CARD = re.compile(r"\d{12,19}|\d{4}(?:[ -]\d{4}){2,3}(?:[ -]\d{1,3})?|\d{4}[ -]\d{6}[ -]\d{4,5}")
_MAY_HOLD = re.compile("[0-9@=:]")


class Pseudonyms:
    """The keyed permutations, one for each kind of value and format."""

    def __init__(self, key: bytes) -> None:
        self.key = hashlib.blake2b(key).digest()
        self.make: dict[str, Callable[[str], str | None]] = {
            "email": lambda v: self.characters("email", v),
            "credential": lambda v: self.characters("credential", v),
            "setting": lambda v: self.characters("credential", v),
            "social": lambda v: self.characters("social", v),
            "phone": lambda v: self.characters("phone", v),
            "international": self.international,
            "account": self.account,
            "address": self.address,
            "date": self.date,
            "card": self.card,
        }

    def permute(self, kind: str, value: int, size: int) -> int:
        """The place of ``value`` in a permutation of ``range(size)``."""
        if size < 2:
            return value
        half = ((size - 1).bit_length() + 1) // 2
        mask, name = (1 << half) - 1, f"{kind}:{size}:".encode()
        while True:  # a result beyond the range is permuted again, until one lies in it
            left, right = value >> half, value & mask
            for k in range(ROUNDS):
                told = hashlib.blake2b(name + b"%d:%d" % (k, right), key=self.key).digest()
                left, right = right, left ^ (int.from_bytes(told) & mask)
            value = left << half | right
            if value < size:
                return value

    def characters(self, kind: str, text: str) -> str:
        """Permute letters among letters and digits among digits; the rest stays."""
        small = "abcdef" if kind == "credential" and not set(text) - set("abcdef" + DIGITS) else LOWER
        sets = {c: s for s in (DIGITS, small, UPPER) for c in s}
        places = [i for i, c in enumerate(text) if c in sets]
        out = list(text)
        for start in range(0, len(places), PIECE):
            part = places[start : start + PIECE]
            value, size = 0, 1
            for i in part:
                value, size = value * len(sets[text[i]]) + sets[text[i]].index(text[i]), size * len(sets[text[i]])
            value = self.permute(f"{kind}{start}", value, size)
            for i in reversed(part):
                value, digit = divmod(value, len(sets[text[i]]))
                out[i] = sets[text[i]][digit]
        return "".join(out)

    def international(self, text: str) -> str | None:
        """The first two digits stay: country codes differ in length, not all are in use."""
        digits = re.sub(r"\D", "", text)
        return _fill(text, digits[:2] + self.characters("international", digits[2:])) if 8 <= len(digits) <= 15 else None

    def card(self, text: str) -> str | None:
        digits = re.sub(r"\D", "", text)
        if luhn(digits):
            return None
        body = self.characters("card", digits[:-1])
        return _fill(text, body + str(-luhn(body + "0") % 10))

    def account(self, text: str) -> str | None:
        plain = text.replace(" ", "")
        if not 15 <= len(plain) <= 34 or _mod97(plain[4:] + plain[:4]) != 1:
            return None
        body = self.characters("account", plain[4:])
        return _fill(text, f"{plain[:2]}{98 - _mod97(body + plain[:2] + '00'):02d}{body}")

    def address(self, text: str) -> str | None:
        """Octets keep their number of digits."""
        parts = text.split(".")
        if any(int(p) > 255 or str(int(p)) != p for p in parts):
            return None
        ranges = [{1: (0, 10), 2: (10, 90), 3: (100, 156)}[len(p)] for p in parts]
        value, size = 0, 1
        for part, (low, count) in zip(parts, ranges):
            value, size = value * count + int(part) - low, size * count
        value, out = self.permute("address" + ".".join(str(c) for _, c in ranges), value, size), []
        for low, count in reversed(ranges):
            value, rest = divmod(value, count)
            out.append(str(low + rest))
        return ".".join(reversed(out))

    def date(self, text: str) -> str | None:
        """The day comes before the month, unless only the other order gives a date."""
        for form in ("%Y-%m-%d",) if text[4] == "-" else (f"%d{text[2]}%m{text[5]}%Y", f"%m{text[2]}%d{text[5]}%Y"):
            try:
                day = dt.datetime.strptime(text, form).toordinal() - FIRST_DAY
            except ValueError:
                continue
            return dt.date.fromordinal(FIRST_DAY + self.permute("date", day, DAYS)).strftime(form) if 0 <= day < DAYS else None
        return None

    def replace(self, text: str) -> tuple[str, list[dict]]:
        """``text`` with pseudonyms, and the kind, start and length of each."""
        found: list[dict] = []
        if not _MAY_HOLD.search(text):
            return text, found
        out, done, at = [], 0, 0
        while m := _PATTERN.search(text, at):
            at, kind = m.end(), m.lastgroup
            new = self.make[kind](m[kind])
            values = [(*m.span(kind), kind, new)]
            if new is None:
                values, at = self.within(text, m.start(), m.end())
            for start, end, kind, new in values:
                found.append({"kind": "credential" if kind == "setting" else kind, "start": start, "length": len(new)})
                out += [text[done:start], new]
                done = end
        return "".join([*out, text[done:]]), found

    def within(self, text: str, start: int, stop: int) -> tuple[list[tuple[int, int, str, str]], int]:
        """Start, end, kind and pseudonym of the values in a row of numbers that is no valid
        value as a whole, and where the row ends.  All kinds and lengths are tried at each
        number; of values that overlap, the longest stays."""
        valid = []
        while first := _START.search(text, start, stop):
            start = first.end()
            for pattern in _KINDS:
                if whole := pattern.match(text, first.start()):
                    stop = max(stop, whole.end())
                    ends = [e.end() for e in _END.finditer(text, *whole.span())]
                    for m in (whole, *(pattern.match(text, first.start(), e) for e in ends if e < whole.end())):
                        if m and (m.lastgroup != "card" or _CARD.fullmatch(m["card"])):
                            new = self.make[m.lastgroup](m[m.lastgroup])
                            if new is not None:
                                valid.append((*m.span(m.lastgroup), m.lastgroup, new))
        kept, taken = [], set()
        for value in sorted(valid, key=lambda v: v[0] - v[1]):
            if taken.isdisjoint(range(*value[:2])):
                taken.update(range(*value[:2]))
                kept.append(value)
        return sorted(kept), stop


def luhn(digits: str) -> int:
    """0 for a valid card number."""
    return (sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10


def _mod97(text: str) -> int:
    return int("".join(str(int(c, 36)) for c in text)) % 97


def _fill(form: str, characters: str) -> str:
    """``characters`` in the places of the letters and digits of ``form``."""
    rest = iter(characters)
    return "".join(next(rest) if c.isalnum() else c for c in form)


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with pseudonyms in ``text`` and a column ``pii`` (kind, start and length in
    characters of each).  A column that has that name already is replaced.

    Other columns and the row count stay as they are; a null text stays null.  Numbers that
    fail their check, such as a card number with a wrong check digit, are left alone, but
    values that stand next to other numbers are found.
    """
    others = docs.drop("pii")
    limit_batches(docs.sparkSession)

    @F.arrow_udf("text string, pii array<struct<kind string, start int, length int>>")
    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = Pseudonyms(key)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("length", pa.int32())]))
        for column in texts:
            pairs = [(None, []) if (text := x.as_py()) is None else names.replace(text) for x in column]
            yield pa.StructArray.from_arrays([pa.array([t for t, _ in pairs], pa.string()), pa.array([f for _, f in pairs], kind)], ["text", "pii"])

    new = free_name(docs, "new")
    named = zip(others.columns, columns(others))
    return others.withColumn(new, run(F.col("text").cast("string"))).select(*(F.col(f"{new}.text") if name == "text" else own for name, own in named), F.col(f"{new}.pii"))


def session_key(spark: SparkSession) -> bytes:
    """The key in the setting ``spark.tierline.pseudonymSecret``, whose name keeps it out of logs.  Where it is unset, a new
    random key: pseudonyms are then linked within the run only."""
    return (spark.conf.get("spark.tierline.pseudonymSecret", None) or secrets.token_hex(32)).encode()


def private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced."""
    return pseudonymize(load(spark, folder, "documents"), session_key(spark)).select("doc_id", "text", "pii")
