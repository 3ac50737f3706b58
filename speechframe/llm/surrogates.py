"""Personal data replaced by realistic stand-ins.

Masks such as ``[EMAIL]`` teach a model to write masks. Here each detected entity gets a keyed
replacement of the same type and format, so the text stays natural:

* Numbers, addresses and secrets go through a keyed permutation of all strings of the same
  format. Equal entities get equal stand-ins in every document, different ones never share
  one, and nobody without the key can go back.
* Names of people draw from name lists of the same gender and script. Later mentions of a
  part of the name follow.

A stand-in that the document already uses, as an entity or for another one, is drawn again, and
so is a name that stands anywhere in the text. Check digits of card and bank account numbers are
right exactly where they were before.

Not detected are people named without a title before them somewhere in the text, and phone
numbers written as one run of digits.
"""

from __future__ import annotations

import hashlib
import itertools
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speechframe.session import ship_package

FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Signora", "Госпожа")
MALE_TITLES = ("Mr", "Herr", "Monsieur", "Señor", "Signor", "Господин")

#: Given names by script and gender, surnames by script.
GIVEN_NAMES = {
    ("latin", "f"): "Alice Anna Clara Elena Emma Eva Greta Helen Ines Julia Laura Lena Maria Nina Nora Paula Rosa Sara Sofia Vera",
    ("latin", "m"): "Adam Alan Bruno Carl David Emil Felix Hugo Ivan Jonas Leo Louis Marco Martin Oscar Pablo Paul Simon Thomas Victor",
    ("cyrillic", "f"): "Анна Вера Дарья Елена Ирина Мария Нина Ольга Софья Юлия",
    ("cyrillic", "m"): "Антон Борис Виктор Глеб Денис Иван Олег Павел Роман Юрий",
}
SURNAMES = {
    ("latin", "f"): "Adler Baker Bernard Blanco Carter Costa Dubois Fischer Garnier Gray Hill Keller Lang Lopez Marin Meyer Moreau Navarro Nolan Ortega Parker Petit Ramos Reed Richter Rivera Sanders Torres Vogel Wagner Walker Weber",
    ("cyrillic", "f"): "Белова Власова Громова Жукова Зайцева Киселева Лебедева Орлова Соколова Фомина",
    ("cyrillic", "m"): "Белов Власов Громов Жуков Зайцев Киселев Лебедев Орлов Соколов Фомин",
}
SURNAMES["latin", "m"] = SURNAMES["latin", "f"]

# Capital letters of the Latin and Cyrillic scripts.
_CAPITAL = "[" + "".join(c for c in map(chr, [*range(0x250), *range(0x400, 0x530)]) if c.isupper()) + "]"
_TITLES = "|".join(sorted(FEMALE_TITLES + MALE_TITLES, key=len, reverse=True))
#: Kind, texts of which every match or the words before it hold one, and the pattern. Group 1 is replaced.
PATTERNS = (
    ("secret", "=:", r"(?i:\b(?:token|secret|passw(?:or)?d|api[_-]?key|access[_-]?key)[\"']?\s{0,3}[=:]\s{0,3}[\"']?)((?=[A-Za-z+/_-]*\d)[A-Za-z0-9+/_-]{12,})"),
    ("email", "@", r"(?<![\w.+-])([\w+-](?:[\w.+-]{0,62}[\w+-])?@[\w-]+(?:\.[\w-]+)+)"),
    ("iban", "0123456789", r"\b([A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?)\b"),
    ("ip", "0123456789", r"(?<![\d.])((?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d))(?!\.?\d)"),
    ("phone", "(", r"(?<![\w(])((?:\+?\d{1,3}[ .-]?)?\(\d{2,5}\)[ .-]?\d{2,5}(?:[ .-]?\d{2,5}){1,3})(?!\w)"),
    ("phone", "+", r"(?<!\w)(\+\d{1,3}(?:[ .-]?\d{2,5}){2,5})(?!\w)"),
    ("phone", "-", r"(?<![\w-])((?:1-)?\d{3}-\d{3}-\d{4})(?![\w-])"),
    ("phone", "0123456789", r"(?<![\w.-])(\d{3}\.\d{3}\.\d{4})(?!\.?\w|-)"),
    ("phone", "0", r"(?<![\w.,-])(0[1-9]\d{1,3}[ /-]\d{6,8})(?![\w-])"),
    ("national_id", "-", r"(?<![\w-])(\d{3}-\d{2}-\d{4})(?![\w-])"),
    ("card", "0123456789", r"(?<![\w.-])(\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7})(?![\w-])"),
    ("name", FEMALE_TITLES + MALE_TITLES, rf"\b(?:{_TITLES})\.?\s({_CAPITAL}\w+(?: {_CAPITAL}\w+)?)"),
)
_COMPILED = tuple((kind, held, re.compile(pattern)) for kind, held, pattern in PATTERNS)
_TITLE_BEFORE = re.compile(rf"\b({_TITLES})\.?\s$")


def _number(key: bytes, *parts: object) -> int:
    return int.from_bytes(hashlib.blake2b(repr(parts).encode(), key=key, digest_size=32).digest(), "big")


def _permuted(digits: list[int], sizes: list[int], key: bytes, tweak: tuple) -> list[int]:
    """A keyed permutation of all lists whose i-th digit is below ``sizes[i]``."""
    half = (len(digits) + 1) // 2
    values, spans = [], []
    for part, size in ((digits[:half], sizes[:half]), (digits[half:], sizes[half:])):
        value, span = 0, 1
        for digit, n in zip(part, size):
            value, span = value * n + digit, span * n
        values.append(value)
        spans.append(span)
    # Each half is shifted by a keyed function of the other, which can always be undone.
    for step in range(10):
        side = step % 2
        values[side] = (values[side] + _number(key, tweak, sizes, step, values[1 - side])) % spans[side]
    out = []
    for value, size in ((values[1], sizes[half:]), (values[0], sizes[:half])):
        for n in reversed(size):
            value, digit = divmod(value, n)
            out.append(digit)
    return out[::-1]


def _same_format(text: str, key: bytes, tweak: tuple, letters: int = 26) -> str:
    """Digits become digits and Latin letters letters of the same case; the rest stays."""
    at = [i for i, c in enumerate(text) if c.isascii() and c.isalnum()]
    sizes = [10 if text[i].isdigit() else letters for i in at]
    digits = [int(text[i]) if text[i].isdigit() else ord(text[i].lower()) - 97 for i in at]
    out = list(text)
    for i, n, digit in zip(at, sizes, _permuted(digits, sizes, key, tweak)):
        out[i] = str(digit) if n == 10 else chr(97 + digit) if text[i].islower() else chr(65 + digit)
    return "".join(out)


def _card_check(number: str) -> int:
    """The digit that completes a card number."""
    digits = [int(c) for c in reversed(number) if c.isdigit()]
    return -sum(d if i % 2 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10


def _account_check(country: str, account: str) -> int:
    """The two check digits of an international bank account number."""
    return 98 - int("".join(str(int(c, 36)) for c in account + country if c != " ") + "00") % 97


def stand_in(kind: str, value: str, key: bytes, attempt: int = 0) -> str:
    """The replacement of an entity other than a name; ``attempt`` gives further ones."""
    tweak = (kind, attempt)
    if kind == "ip":
        return ".".join(map(str, _permuted([int(x) for x in value.split(".")], [256] * 4, key, tweak)))
    if kind == "email":
        before, dot, last = value.rpartition(".")
        return _same_format(before, key, tweak) + dot + last
    # Check digits keep their distance to the right ones, so different numbers stay different.
    if kind == "card":
        new = _same_format(value[:-1], key, tweak)
        return new + str((int(value[-1]) - _card_check(value[:-1]) + _card_check(new)) % 10)
    if kind == "iban":
        country, account = value[:2], value[4:]
        new = _same_format(account, key, tweak)
        check = int(value[2:4]) - _account_check(country, account) + _account_check(country, new)
        return f"{country}{check % 100:02}{new}"
    if kind == "phone" and value[0] == "+":
        country = re.match(r"\+\d{1,3}(?=\D)|\+\d", value)[0]
        return country + _same_format(value[len(country) :], key, tweak)
    hexadecimal = kind == "secret" and re.fullmatch("[0-9a-fA-F]+", value)
    return _same_format(value, key, tweak, 6 if hexadecimal else 26)


def name_stand_in(part: str, surname: bool, gender: str, key: bytes, attempt: int = 0) -> str:
    """A given name or surname of the same gender, script and case; later attempts are double names."""
    script = "cyrillic" if re.search("[Ѐ-ӿ]", part) else "latin"
    names = (SURNAMES if surname else GIVEN_NAMES)[script, gender].split()
    picks = [names[_number(key, "name", part.lower(), attempt, i) % len(names)] for i in range(1 + attempt // 8)]
    name = "-".join(picks)
    return name.upper() if part.isupper() and len(part) > 1 else name


def find_entities(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of the entities in a text, in order and without overlaps."""
    found: list[tuple[int, int, str]] = []
    for kind, held, pattern in _COMPILED:
        if any(x in text for x in held):
            found += [(*m.span(1), kind) for m in pattern.finditer(text)]
    kept: list[tuple[int, int, str]] = []
    for entity in sorted(found, key=lambda e: (e[0], -e[1])):
        if not kept or entity[0] >= kept[-1][1]:
            kept.append(entity)
    return kept


def replace_entities(text: str, key: bytes) -> tuple[str, list[str]]:
    """The text with stand-ins, and the kinds of the entities replaced."""
    entities = find_entities(text)
    if not entities:
        return text, []
    people = [e for e in entities if e[2] == "name"]
    parts: dict[str, tuple[bool, str]] = {}
    # Somebody without a title may bear any of these names.
    words = {w.casefold() for form in (r"\w+", r"[\w-]+") for w in re.findall(form, text)} if people else set()
    for start, end, _ in people:
        title = _TITLE_BEFORE.search(text, max(0, start - 12), start)
        gender = "m" if title and title[1] in MALE_TITLES else "f"
        *given, last = text[start:end].split(" ")
        for part, surname in [*((g, False) for g in given), (last, True)]:
            parts.setdefault(part, (surname, gender))
    if parts:
        # Later mentions may hold only a part of the name.
        mentions = re.finditer(rf"\b(?:{'|'.join(map(re.escape, sorted(parts)))})\b", text)
        others = [e for e in entities if e[2] != "name"]
        entities = find_free([(*m.span(), "name") for m in mentions], others)
    originals = {text[start:end] for start, end, _ in entities}
    chosen: dict[tuple[str, str], str] = {}
    taken: set[str] = set()
    out, at = [], 0
    for start, end, kind in entities:
        value = text[start:end]
        if (kind, value) not in chosen:
            draws = (
                name_stand_in(value, *parts[value], key, i) if kind == "name" else stand_in(kind, value, key, i)
                for i in itertools.count()
            )
            # A value too short to have enough stand-ins keeps the last one drawn.
            used = words if kind == "name" else ()
            free = (d for d in itertools.islice(draws, 200) if d not in originals and d not in taken and d.casefold() not in used)
            new = next(free, None)
            chosen[kind, value] = new or stand_in("secret", value, key)
            taken.add(chosen[kind, value])
        out += [text[at:start], chosen[kind, value]]
        at = end
    return "".join([*out, text[at:]]), [kind for _, _, kind in entities]


def find_free(spans: list[tuple[int, int, str]], others: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """``others`` and those of ``spans`` that overlap none of them, in order."""
    inside = sorted([*((e, 0) for e in others), *((e, 1) for e in spans)], key=lambda x: (x[0][0], x[1]))
    kept: list[tuple[tuple[int, int, str], int]] = []
    for entity, rank in inside:
        while kept and kept[-1][0][1] > entity[0] and rank < kept[-1][1]:
            kept.pop()
        if not kept or kept[-1][0][1] <= entity[0]:
            kept.append((entity, rank))
    return [entity for entity, _ in kept]


def with_surrogates(df: DataFrame, key: str, text: str | Column = "text") -> Column:
    """A column ``struct<text, kinds>``: the whole text with stand-ins, and what was replaced.

    A null text stays null with no kinds. Equal texts give equal results on any row.
    """
    ship_package(df.sparkSession)
    secret = hashlib.blake2b(key.encode(), digest_size=32).digest()

    @F.pandas_udf("text string, kinds array<string>")
    def replaced(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(None, []) if text is None else replace_entities(text, secret) for text in batch]
            yield pd.DataFrame(rows, columns=["text", "kinds"])

    return replaced(F.col(text) if isinstance(text, str) else text)
