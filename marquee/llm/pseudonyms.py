"""Format-preserving pseudonyms for numbers, dates and addresses that identify people.

Each value found is checked for its kind and then permuted within its own
format by a keyed Feistel network: a card number becomes another card number
with a right check digit, a date another date.  The permutation depends on
the key and the kind alone, so equal values stay equal in every document and
different ones stay different, without any table of replacements.
"""

from __future__ import annotations

import datetime
import hashlib
import re
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ROUNDS = 8
_DIGITS, _LOWER, _UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HEX = {c: "0123456789abcdef" for c in "0123456789abcdef"}, {c: "0123456789ABCDEF" for c in "0123456789ABCDEF"}
_PLAIN = {c: alphabet for alphabet in (_DIGITS, _LOWER, _UPPER) for c in alphabet}
_FIRST_DAY, _DAYS = datetime.date(1900, 1, 1).toordinal(), 73_049  # to 2099-12-31

#: One group per kind; the first that matches at a place is tried.
_VALUES = re.compile(r"""
    (?P<email>(?<![^\s@<>"'(),;:|])[^\s@<>"'(),;:|]+@[A-Za-z0-9](?:[A-Za-z0-9-]*[A-Za-z0-9])?(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})
  | (?<![\w.])(?:
        (?P<date>(?:19|20)\d\d[-/]\d\d[-/]\d\d|\d\d[-/.]\d\d[-/.](?:19|20)\d\d)(?:(?![\w-])|(?=T\d\d))
      | (?P<ip>\d{1,3}(?:\.\d{1,3}){3})(?!\.?\d)
      | (?P<secret>(?=[0-9]*[a-f])[0-9a-f]{32,}|(?=[0-9]*[A-F])[0-9A-F]{32,})(?!\w)
      | (?P<iban>[A-Z]{2}\d\d(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?)(?!\w)
      | (?P<ssn>\d{3}-\d\d-\d{4})(?![\w-])
      | (?P<phone>(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?)\d{3,4}[ .-]?\d{3,4}|\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}
                 |\d{3}[.-]\d{3}[.-]\d{4}(?!-))(?!\w)
      | (?P<card>\d(?:[ -]?\d){12,18})(?!\w)
    )""", re.VERBOSE)
#: First digits of the card brands and the lengths of their numbers, the usual one first.
_CARD_LENGTHS = {"4": (16, 13, 19), "51": (16,), "52": (16,), "53": (16,), "54": (16,), "55": (16,), "22": (16,),
                 "23": (16,), "24": (16,), "25": (16,), "26": (16,), "27": (16,), "34": (15,), "37": (15,),
                 "30": (14, 16), "36": (14, 16), "38": (14, 16), "39": (14, 16), "35": (16,), "60": (16, 19),
                 "62": (16, 17, 18, 19), "64": (16, 19), "65": (16, 19)}
_ANY = re.compile(r"[0-9@]")
_FIRST_PART = re.compile(r"[A-Z]*\d+|.", re.DOTALL)
_IBAN_LENGTHS = {entry[:2]: int(entry[2:]) for entry in """AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BR29 BY28 CH21
CR22 CY28 CZ24 DE22 DK18 DO28 EE20 EG29 ES24 FI18 FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HR21 HU28 IE22 IL23 IQ23 IS26
IT27 JO30 KW30 KZ20 LB28 LC32 LI21 LT20 LU20 LV21 LY25 MC27 MD24 ME22 MK19 MR27 MT31 MU30 NL18 NO15 PK24 PL28 PS29 PT25
QA29 RO24 RS22 SA24 SC31 SE24 SI19 SK24 SM27 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20""".split()}


class Permutation:
    """Keyed one-to-one maps on numbers and on texts that keep their format."""

    def __init__(self, key: bytes, kind: str):
        self.key, self.kind = hashlib.blake2b(key, digest_size=32).digest(), kind.encode()

    def _hash(self, turn: int, value: int, left: int, right: int) -> int:
        data = b"%s|%d|%d|%d|%d" % (self.kind, turn, left, right, value)
        return int.from_bytes(hashlib.blake2b(data, key=self.key, digest_size=64).digest(), "big")

    def pair(self, a: int, b: int, left: int, right: int) -> tuple[int, int]:
        """Feistel rounds on ``a`` below ``left`` and ``b`` below ``right``, each shifted by a hash of the other."""
        for turn in range(0, _ROUNDS, 2):
            a = (a + self._hash(turn, b, left, right)) % left
            b = (b + self._hash(turn + 1, a, left, right)) % right
        return a, b

    def number(self, value: int, size: int) -> int:
        """``value`` permuted among the numbers below ``size``; values that leave the range go round again."""
        right = int(size ** 0.5) + 1
        left = -(-size // right)
        while True:
            a, b = self.pair(value // right, value % right, left, right)
            value = a * right + b
            if value < size:
                return value

    def text(self, value: str, alphabets: dict[str, str] = _PLAIN) -> str:
        """Each character replaced within its alphabet; characters without one stay."""
        places = [i for i, c in enumerate(value) if c in alphabets]
        out, halves, sizes = list(value), [0, 0], [1, 1]
        cut = len(places) // 2
        for k, i in enumerate(places):
            alphabet = alphabets[value[i]]
            halves[k >= cut] = halves[k >= cut] * len(alphabet) + alphabet.index(value[i])
            sizes[k >= cut] *= len(alphabet)
        moved = list(self.pair(*halves, *sizes))
        for k in range(len(places) - 1, -1, -1):
            alphabet = alphabets[value[places[k]]]
            moved[k >= cut], index = divmod(moved[k >= cut], len(alphabet))
            out[places[k]] = alphabet[index]
        return "".join(out)


def luhn_sum(digits: str) -> int:
    """Weighted digit sum that is a multiple of ten for valid card numbers."""
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))


def _iban_check(body: str, country: str) -> int:
    return 98 - int("".join(str(int(c, 36)) for c in f"{body}{country}00")) % 97


def _refill(pattern: str, characters: str) -> str:
    """``pattern`` with its letters and digits replaced in order; spaces and marks stay."""
    new = iter(characters)
    return "".join(next(new) if c.isalnum() else c for c in pattern)


def _card(value: str, permute: Permutation) -> str | None:
    """The new number for the card number that ``value`` starts with; digits after it are left off."""
    ends = {len(re.sub(r"\D", "", value[:i])): i for i in range(1, len(value) + 1)
            if value[i - 1].isdigit() and not value[i:i + 1].isdigit()}
    brand = next((b for b in (value[:1], re.sub(r"\D", "", value)[:2]) if b in _CARD_LENGTHS), None)
    for size in _CARD_LENGTHS.get(brand, ()):
        digits = re.sub(r"\D", "", value[:ends.get(size, 0)])
        if digits and luhn_sum(digits) % 10 == 0:
            body = brand + permute.text(digits[len(brand):-1])
            return _refill(value[:ends[size]], f"{body}{-luhn_sum(body + '0') % 10}")
    return None


def _date(value: str, permute: Permutation) -> str | None:
    mark = re.search(r"\D", value)[0]
    form = f"%Y{mark}%m{mark}%d" if value[:4].isdigit() else f"%d{mark}%m{mark}%Y"
    for order in (form, form.replace("%d", "%M").replace("%m", "%d").replace("%M", "%m")):
        try:
            day = datetime.datetime.strptime(value, order).toordinal() - _FIRST_DAY
        except ValueError:
            continue
        moved = datetime.date.fromordinal(_FIRST_DAY + permute.number(day, _DAYS))
        return moved.strftime(order)
    return None


def _ip(value: str, permute: Permutation) -> str | None:
    parts = [int(p) for p in value.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(str(b) for b in permute.number(int.from_bytes(bytes(parts), "big"), 1 << 32).to_bytes(4, "big"))


def _iban(value: str, permute: Permutation) -> str | None:
    """The new number for the IBAN that ``value`` starts with; words after it are left off."""
    ends = {i: len(value[:i].replace(" ", "")) for i in range(len(value), 0, -1) if value[i:i + 1] in ("", " ")}
    # The country's own length first: a word too many passes the check digits once in 97 times.
    size = _IBAN_LENGTHS.get(value[:2])
    own = [end for end, length in ends.items() if length == size]
    for end in [*own, len(value)] if size else ends:
        plain = value[:end].replace(" ", "")
        if len(plain) >= 12 and int(plain[2:4]) == _iban_check(plain[4:], plain[:2]):
            body = permute.text(plain[4:])
            return _refill(value[:end], f"{plain[:2]}{_iban_check(body, plain[:2]):02d}{body}")
    return None


def _email(value: str, permute: Permutation) -> str:
    name, _, ending = value.rpartition(".")
    return f"{permute.text(name)}.{ending}"


_CHANGE: dict[str, Callable[[str, Permutation], str | None]] = {
    "email": _email, "date": _date, "ip": _ip, "iban": _iban, "card": _card,
    "secret": lambda value, permute: permute.text(value, _HEX[value != value.lower()]),
    "ssn": lambda value, permute: permute.text(value),
    "phone": lambda value, permute: permute.text(value),
}


class Pseudonyms:
    """Replaces the personal values of a text under one key."""

    def __init__(self, key: bytes):
        self._permute = {kind: Permutation(key, kind) for kind in _CHANGE}

    def __call__(self, text: str) -> tuple[str, int]:
        """The text with pseudonyms and the number of values replaced."""
        if not _ANY.search(text):
            return text, 0
        out, found, done, place = [], 0, 0, 0
        while match := _VALUES.search(text, place):
            kind = match.lastgroup
            new = _CHANGE[kind](match[0], self._permute[kind])
            if new is not None:
                out += text[done:match.start()], new
                found += 1
                # New values are as long as the old ones; what follows a shorter one is searched too.
                done = place = match.start() + len(new)
            else:
                # Other values may follow in what only looked like part of this one.
                place = _FIRST_PART.match(text, match.start()).end()
        return "".join(out) + text[done:], found


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text", count_col: str | None = None) -> DataFrame:
    """``docs`` with the personal values in ``text_col`` replaced, all other columns unchanged.

    Replaced are e-mail addresses (all but the top-level domain), IPv4
    addresses, card numbers of the known brands and IBANs, both with valid check
    digits, social security and phone numbers, calendar dates from 1900
    to 2099 (a time after them stays), and hexadecimal secrets of 32 characters or more.  What only
    looks like one, such as an address part over 255 or a month 13, stays.
    Null texts stay null.  ``count_col`` adds the number of values replaced.
    Whoever holds ``key`` can link values of other texts to these, so it
    belongs in a secret store.
    """
    columns = [c for c in docs.columns if c != count_col]
    place = columns.index(text_col)

    @F.pandas_udf("text string, found long")
    def replace(texts: pd.Series) -> pd.DataFrame:
        change = Pseudonyms(key.encode())
        return pd.DataFrame([(None, 0) if t is None else change(t) for t in texts], columns=["text", "found"])

    done = docs.select(*(F.col(f"`{c}`") for c in columns), replace(F.col(f"`{text_col}`")).alias("_changed"))
    out = [F.col("_changed.text").alias(text_col) if i == place else F.col(f"`{c}`") for i, c in enumerate(columns)]
    return done.select(*out, *([F.col("_changed.found").alias(count_col)] if count_col else []))
