"""Format-preserving pseudonyms for personal numbers and dates.

Every value that passes the check of its kind is replaced by another valid value of the same
format: a keyed Feistel network permutes all values of the format. Equal values get equal
pseudonyms in every document, so records stay linked, and who has the key can undo it.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from datetime import date, datetime
from hashlib import blake2b
from math import isqrt, prod
from secrets import token_bytes
from string import ascii_lowercase, ascii_uppercase, digits

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.llm.frames import pack, read, unpack
from reckon.session import ship_with_tasks

ship_with_tasks(__name__)

ROUNDS = 8
KEY_SETTING = "reckon.pseudonym.key"
FIRST_DAY = date(1900, 1, 1).toordinal()
DAYS = date(2100, 1, 1).toordinal() - FIRST_DAY
# Days after the twelfth of a month: written with slashes and the month first, they can't be read day first.
LATE_DAYS = [day for day in range(DAYS) if date.fromordinal(day + FIRST_DAY).day > 12]

# International country codes: one or two digits where listed, else three.
COUNTRY = re.compile(r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3}")
# Most characters of a card number: 19 digits with a sign between any two.
WIDEST_CARD = 37
# A stretch that may hold numbers; only these are searched for them.
STRETCH = re.compile(r"[\d ().+/-]{7,}+")
NUMBER = re.compile(r"""
    (?<![\w.])(?P<address>\d{1,3}(?:\.\d{1,3}){3})(?!\.?\d)
  | (?<![\w.])(?P<date>\d{4}-\d\d-\d\d|\d\d[./]\d\d[./]\d{4})(?!\w)
  | (?<![\w-])(?P<security>\d{3}-\d\d-\d{4})(?![\w-])
  | (?<![\w.])(?P<phone>\+\d{1,3}[ -]?(?:\(\d{1,4}\)[ -]?)?\d(?:[ .-]?\d){5,11}|\(\d{3}\)[ ]?\d{3}-\d{4}|\d{3}-\d{3}-\d{4})(?!\w)
  | (?<![\w.])(?P<card>\d(?:(?:-|[ ](?!\d{1,3}(?:\.\d{1,3}){3}|\d{4}-\d\d-\d\d(?!\w)|\d\d[./]\d\d[./]\d{4}|\d{3}-\d{2,3}-\d{4}(?!\w)))?\d){12,})(?!\w)
""", re.VERBOSE)
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(?=@[A-Za-z0-9-]+\.[A-Za-z0-9-])")


def permute(value: int, size: int, key: bytes, back: bool = False) -> int:
    """A permutation of 0 to ``size`` - 1 fixed by ``key``: Feistel rounds on two unequal halves.

    The halves span a little more than ``size``; results outside are permuted again.
    """
    low = isqrt(size - 1) + 1
    high = -(-size // low)

    def mix(turn: int, half: int) -> int:
        return int.from_bytes(blake2b(b"%d:%d:%d" % (size, turn, half), key=key, digest_size=24).digest())

    while True:
        left, right = divmod(value, low)
        for turn in reversed(range(ROUNDS)) if back else range(ROUNDS):
            sign = -1 if back else 1
            if turn % 2:
                right = (right + sign * mix(turn, left)) % low
            else:
                left = (left + sign * mix(turn, right)) % high
        value = left * low + right
        if value < size:
            return value


def _fill(form: str, new: str) -> str:
    """``form`` with its digits replaced in order."""
    left = iter(new)
    return re.sub(r"\d", lambda _: next(left), form)


def check_digit(number: str) -> str:
    """The digit that makes a card number valid when put behind ``number`` (Luhn)."""
    total = sum(sum(divmod(2 * int(d), 10)) if i % 2 == 0 else int(d) for i, d in enumerate(reversed(number)))
    return str(-total % 10)


def is_card(found: str) -> bool:
    number = re.sub(r"\D", "", found)
    return check_digit(number[:-1]) == number[-1]


def card_places(found: str) -> list[tuple[int, int]]:
    """Where card numbers may stand by how digits are grouped, the likeliest first.

    A card fills whole groups of digits: up to five of three digits or more, or all there are.
    Four groups of four and undivided numbers go first, then longer ones.
    """
    groups = [m.span() for m in re.finditer(r"\d+", found)]
    runs = {(0, len(groups))} | {(i, j) for i in range(len(groups)) for j in range(i + 1, min(i + 5, len(groups)) + 1)
                                 if all(b - a > 2 for a, b in groups[i:j])}
    ranked = []
    for i, j in runs:
        sizes = [b - a for a, b in groups[i:j]]
        if 13 <= sum(sizes) <= 19:
            ranked.append((sizes != [4] * 4 and len(sizes) > 1, -sum(sizes), groups[i][0], groups[j - 1][1]))
    return [(start, end) for *_, start, end in sorted(ranked)]


def card_spans(found: str) -> list[tuple[int, int]]:
    """Where valid card numbers stand in ``found``, digits that may hold other short numbers beside them."""
    taken, spans = bytearray(len(found)), []
    for start, end in card_places(found):
        if not any(taken[start:end]) and is_card(found[start:end]):
            taken[start:end] = b"\1" * (end - start)
            spans.append((start, end))
    return sorted(spans)


class Pseudonyms:
    """Replaces and, with ``back``, restores the values of each kind; a value that isn't valid stays."""

    def __init__(self, key: bytes, back: bool = False):
        self.back = back
        self.move = lambda value, size: permute(value, size, key, back)

    def address(self, found: str) -> str:
        parts = [int(part) for part in found.split(".")]
        if max(parts) > 255:
            return found
        return ".".join(map(str, self.move(int.from_bytes(bytes(parts)), 1 << 32).to_bytes(4)))

    def date(self, found: str) -> str:
        """Slashed dates are read day first; those only valid month first are permuted among themselves."""
        order = "%Y-%m-%d" if found[4] == "-" else f"%d{found[2]}%m{found[2]}%Y"
        if found[2] == "/" and int(found[3:5]) > 12:
            order = "%m/%d/%Y"
        try:
            day = datetime.strptime(found, order).toordinal() - FIRST_DAY
        except ValueError:
            return found
        if not 0 <= day < DAYS:
            return found
        if order == "%m/%d/%Y":
            day = LATE_DAYS[self.move(bisect_left(LATE_DAYS, day), len(LATE_DAYS))]
        else:
            day = self.move(day, DAYS)
        return date.fromordinal(day + FIRST_DAY).strftime(order)

    def security(self, found: str) -> str:
        area, group, serial = map(int, found.split("-"))
        if area in (0, 666) or area >= 900 or not group or not serial:
            return found
        value = self.move(((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1, 898 * 99 * 9999)
        area, group, serial = value // 9999 // 99 + 1, value // 9999 % 99 + 1, value % 9999 + 1
        return f"{area + (area >= 666):03}-{group:02}-{serial:04}"

    def phone(self, found: str) -> str:
        number = re.sub(r"\D", "", found)
        country = COUNTRY.match(number)[0] if found[0] == "+" else ""
        own = number[len(country):]
        return _fill(found, country + (f"{self.move(int(own), 10 ** len(own)):0{len(own)}}" if own else ""))

    def cards(self, found: str) -> list[tuple[int, int, str]]:
        """Start, end and replacement of each card number in ``found``.

        A number is moved on while its new digits would make others beside it read as a card, so
        that the same places are found again when the step is undone.
        """
        spans = card_spans(found)
        chosen, rank = set(spans), {place: i for i, place in enumerate(card_places(found))}
        places, text = sorted(rank), list(found)

        def beside(start: int, end: int) -> list[tuple[int, int]]:
            near = places[bisect_left(places, (start - WIDEST_CARD,)):bisect_left(places, (end,))]
            return [place for place in near if place[1] > start]

        def misleads(place: tuple[int, int]) -> bool:
            return place not in chosen and is_card("".join(text[slice(*place)])) and not any(
                rank[other] < rank[place] for other in beside(*place) if other in chosen)

        for start, end in reversed(spans) if self.back else spans:
            while True:
                form = "".join(text[start:end])
                number = re.sub(r"\D", "", form)
                n = len(number) - 1
                changed = f"{self.move(int(number[:-1]), 10 ** n):0{n}}"
                text[start:end] = _fill(form, changed + check_digit(changed))
                if not any(map(misleads, beside(start, end))):
                    break
        return [(start, end, "".join(text[start:end])) for start, end in spans]

    def email(self, found: str) -> str:
        """Letters stay letters of their case, digits stay digits, and signs stay as they are."""
        sets = [next((s for s in (digits, ascii_lowercase, ascii_uppercase) if c in s), c) for c in found]
        value = 0
        for c, known in zip(found, sets):
            value = value * len(known) + known.index(c)
        value, changed = self.move(value, prod(map(len, sets))), []
        for known in reversed(sets):
            value, place = divmod(value, len(known))
            changed.append(known[place])
        return "".join(reversed(changed))

    def rewrite(self, text: str) -> tuple[str, int]:
        """A whole text with all its valid values replaced, and how many there were."""
        changes: list[tuple[int, int, str]] = []
        if "@" in text:
            changes += [(*m.span(), self.email(m[0])) for m in EMAIL.finditer(text)]
        for stretch in STRETCH.finditer(text):
            end = stretch.start() + len(stretch[0].rstrip(" ().+/-"))
            for m in NUMBER.finditer(text, stretch.start(), end + 1) if end > stretch.start() else ():
                if m.lastgroup == "card":
                    changes += [(m.start() + start, m.start() + end, new) for start, end, new in self.cards(m[0])]
                    continue
                new = getattr(self, m.lastgroup)(m[0])
                if new != m[0]:
                    changes.append((*m.span(), new))
        parts, at = [], 0
        for start, end, new in sorted(changes):
            if start >= at:
                parts += [text[at:start], new]
                at = end
        return "".join([*parts, text[at:]]), len(changes)


def pseudonymize(documents: DataFrame, key: bytes, back: bool = False) -> DataFrame:
    """``documents`` with personal values in ``text`` replaced, and their number in ``n_replaced``.

    Handles card numbers with a valid check digit, telephone numbers, IPv4 addresses, US social
    security numbers, dates from 1900 to 2099 and the names in e-mail addresses. Null texts stay
    null. The same key with ``back`` restores the texts.
    """
    def rewrite(texts: pd.Series) -> pd.DataFrame:
        names = Pseudonyms(key, back)
        found = [(None, 0) if text is None else names.rewrite(text) for text in texts]
        return pd.DataFrame(found, columns=["text", "n"])

    of = F.pandas_udf(rewrite, "text string, n long")
    return unpack(pack(documents, new=of("text")), text=F.col("new.text"), n_replaced=F.col("new.n"))


def pseudonymize_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document under ``root`` with pseudonyms for personal numbers and dates.

    The key is the session's setting ``reckon.pseudonym.key``. Without it, a new random key
    links values within this result only.
    """
    setting = spark.conf.get(KEY_SETTING, None)
    key = blake2b(setting.encode()).digest() if setting else token_bytes(64)
    return pseudonymize(read(spark, root, "documents").select("doc_id", "text"), key)
