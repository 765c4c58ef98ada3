"""Pseudonyms that keep the format of personal data.

Each value is validated, numbered among all values of its kind and format, and
its number is permuted with a keyed Feistel network.  The permutation is one to
one, so equal values get equal pseudonyms in every document and different ones
stay different; without the key there is no way back.
"""

from __future__ import annotations

import datetime
import hashlib
import re
import string
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
PIECE = 64
# Country codes have one or two digits, or three where neither is one.
COUNTRY = re.compile(r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}")
FIRST_DAY = datetime.date(1900, 1, 1).toordinal()
DAYS = datetime.date(2100, 1, 1).toordinal() - FIRST_DAY


def permute(value: int, size: int, key: bytes, tweak: str) -> int:
    """A keyed permutation of 0 to ``size - 1``; each ``tweak`` gives another one.

    The Feistel network works on an even number of bits.  A result beyond the
    range is permuted again until it falls inside, which keeps the map one to one.
    """
    half = max((size - 1).bit_length() + 1, 2) // 2
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for i in range(ROUNDS):
            data = f"{tweak}|{size}|{i}|{right}".encode()
            blocks = (hashlib.blake2b(data + b"|%d" % j, key=key).digest() for j in range(half // 512 + 1))
            left, right = right, left ^ (int.from_bytes(b"".join(blocks), "big") & mask)
        value = left << half | right
        if value < size:
            return value


def _replace_signs(text: str, key: bytes, tweak: str) -> str:
    """Permutes letters and digits among the strings of the same make-up: digits, small and capital letters in the same places.

    A long text is permuted in pieces, each by its own permutation.
    """
    if len(text) > PIECE:
        pieces = [text[i:i + PIECE] for i in range(0, len(text), PIECE)]
        return "".join(_replace_signs(p, key, f"{tweak}{i}") for i, p in enumerate(pieces))
    alphabets = [next((a for a in (string.digits, string.ascii_lowercase, string.ascii_uppercase) if c in a), c) for c in text]
    number, size = 0, 1
    for sign, alphabet in zip(text, alphabets):
        number, size = number * len(alphabet) + alphabet.index(sign), size * len(alphabet)
    if size == 1:
        return text
    number, out = permute(number, size, key, tweak), []
    for alphabet in reversed(alphabets):
        number, i = divmod(number, len(alphabet))
        out.append(alphabet[i])
    return "".join(reversed(out))


def _in_place_of_digits(text: str, digits: str) -> str:
    rest = iter(digits)
    return "".join(next(rest) if c.isdigit() else c for c in text)


def luhn_digit(digits: str) -> str:
    """The check digit that makes ``digits`` a valid card number."""
    total = sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _card(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if not 13 <= len(digits) <= 19 or len(set(digits)) == 1:
        return None
    if luhn_digit(digits[:-1]) == digits[-1]:
        body = _replace_signs(digits[:-1], key, "card")
        return _in_place_of_digits(text, body + luhn_digit(body))
    if digits[0] == "1":  # no issuer's number, but often a time in fractions of a second
        return None
    # Account numbers without that check stay without it: they permute among themselves.
    body, other = digits, None
    while other is None or luhn_digit(other[:-1]) == other[-1]:
        body = other = _replace_signs(body, key, "account")
    return _in_place_of_digits(text, other)


def _phone(text: str, key: bytes) -> str | None:
    """Numbers with the same digits get the same ones, however they are grouped; a country code stays."""
    digits = re.sub(r"\D", "", text)
    country = COUNTRY.match(digits).group() if text.startswith("+") else ""
    rest = digits[len(country):]
    return _in_place_of_digits(text, country + _replace_signs(rest, key, "phone")) if 7 <= len(rest) <= 15 else None


def _social(text: str, key: bytes) -> str | None:
    area, group, serial = map(int, text.split("-"))
    if area in (0, 666) or area >= 900 or not group or not serial:
        return None
    areas = [a for a in range(1, 900) if a != 666]
    number = permute((areas.index(area) * 99 + group - 1) * 9999 + serial - 1, len(areas) * 99 * 9999, key, "social")
    number, serial = divmod(number, 9999)
    area, group = divmod(number, 99)
    return f"{areas[area]:03}-{group + 1:02}-{serial + 1:04}"


def _address(text: str, key: bytes) -> str | None:
    parts = [int(x) for x in text.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "address").to_bytes(4, "big")))


def _date(text: str, key: bytes) -> str | None:
    first, sign, second, _, third = re.split(r"([-./])", text)
    orders = ["ymd"] if len(first) == 4 else ["dmy", "mdy"]
    for order in orders:
        found = dict(zip(order, (int(first), int(second), int(third))))
        try:
            day = datetime.date(found["y"], found["m"], found["d"]).toordinal() - FIRST_DAY
        except ValueError:
            continue
        if 0 <= day < DAYS:
            new = datetime.date.fromordinal(permute(day, DAYS, key, "date") + FIRST_DAY)
            return sign.join({"y": f"{new.year:04}", "m": f"{new.month:02}", "d": f"{new.day:02}"}[c] for c in order)
    return None


def _email(text: str, key: bytes) -> str | None:
    name, dot, top = text.rpartition(".")
    return _replace_signs(name, key, "email") + dot + top


# Kind, pattern and pseudonym.  At each place the first pattern that matches and validates wins.
KINDS: list[tuple[str, str, Callable[[str, bytes], str | None]]] = [
    ("email", r"(?<![\w.%+-])[\w.%+-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}", _email),
    ("date", r"(?<![\d.-])(?:\d{4}-\d{2}-\d{2}|\d{2}\.\d{2}\.\d{4}|\d{2}/\d{2}/\d{4})(?![\d-]|\.\d)", _date),
    ("social", r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])", _social),
    ("address", r"(?<!\d)(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\d|\.\d)", _address),
    ("phone", r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}|\d{2,4}(?:[ .-]?\d{2,4}){1,3})(?!\d)", _phone),
    ("phone", r"(?<![\d(-])(?:\(\d{3}\) ?|\d{3}-)\d{3}-\d{4}(?![\d-])", _phone),
    ("card", r"(?<![\dA-Za-z])\d(?:[ -]?\d){12,18}(?![\dA-Za-z])", _card),
]
_ANY = re.compile("|".join(f"({pattern})" for _, pattern, _ in KINDS), re.A)
_EACH = [re.compile(pattern, re.A) for _, pattern, _ in KINDS]
# Every value has an at sign or a digit with five more digits or separators after it.
_HINT = re.compile(r"@|\d[\d .()/+-]{5}", re.A)


@lru_cache(maxsize=200_000)
def pseudonym(value: str, first: int, key: bytes) -> tuple[str, str] | None:
    """Kind and pseudonym of ``value``, which the pattern number ``first`` found; None if no pattern validates it."""
    for (kind, _, make), pattern in zip(KINDS[first:], _EACH[first:]):
        if pattern.fullmatch(value) and (new := make(value, key)) is not None:
            return kind, new
    return None


def pseudonymise(text: str, key: bytes) -> tuple[str, dict[str, int]]:
    """``text`` with its personal data replaced, and the number of replacements by kind."""
    counts: dict[str, int] = {}

    def replace(match: re.Match) -> str:
        found = pseudonym(match.group(), match.lastindex - 1, key)
        if found is None:
            return match.group()
        counts[found[0]] = counts.get(found[0], 0) + 1
        return found[1]

    return (_ANY.sub(replace, text) if _HINT.search(text) else text), counts


def pseudonymise_documents(docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``text_col`` with pseudonyms, and ``replaced`` (number of replacements by kind) of every row.

    Found are e-mail addresses, dates, US social security numbers, IPv4 addresses, phone numbers, and
    card and account numbers.  Values that don't validate, such as the 31st of February, stay.
    A null text stays null with no replacements.  Time grows with the length of a text and of its values.  ``key`` has 16 to 64 bytes; who has
    it can link values to pseudonyms, so keep it apart from the result.
    """
    if not 16 <= len(key) <= 64:
        raise ValueError("the key needs 16 to 64 bytes")

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(None, {}) if t is None else pseudonymise(t, key) for t in batch.column(1).to_pylist()]
            texts, counts = [t for t, _ in found], [list(c.items()) for _, c in found]
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string()), pa.array(counts, pa.map_(pa.string(), pa.int32()))],
                                  names=[id_col, text_col, "replaced"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(replace, f"`{id_col}` {kind}, `{text_col}` string, replaced map<string,int>")
