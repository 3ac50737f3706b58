# All names, addresses, numbers and secrets here are made up for the tests.
import itertools
import math
import re

import pytest

from speechframe.llm import surrogates
from tests.llm.helpers import documents, empty_like, with_odd_columns

KEY = b"k" * 32
SECRET = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
TEXT = (
    f"Mr. John Smith (john.smith@mail.example.org, +1 (771) 555-1655) logged in from 10.20.30.40. "
    f'token = "{SECRET}" card 4111 1111 1111 1111, id 123-45-6789. Smith called again; John did not.'
)


def replaced(text):
    return surrogates.replace_entities(text, KEY)


def test_kinds_and_format():
    text, kinds = replaced(TEXT)
    assert set(kinds) == {"name", "email", "phone", "ip", "secret", "card", "national_id"}
    for value in ("John", "Smith", "john.smith", "555-1655", "10.20.30.40", SECRET, "4111 1111", "123-45-6789"):
        assert value not in text
    pattern = (
        r"Mr\. (\w+) (\w+) \([a-z]{4}\.[a-z]{5}@[a-z]{4}\.[a-z]{7}\.org, \+1 \(\d{3}\) \d{3}-\d{4}\) logged in from "
        r'(?:\d{1,3}\.){3}\d{1,3}\. token = "[0-9a-f]{40}" card \d{4} \d{4} \d{4} \d{4}, id \d{3}-\d\d-\d{4}\. (\w+) called again; (\w+) did not\.'
    )
    match = re.fullmatch(pattern, text)
    assert match and match[1] == match[4] and match[2] == match[3]
    assert match[1] in surrogates.GIVEN_NAMES["latin", "m"].split()


def test_same_entity_same_stand_in_everywhere():
    one, two = replaced("to a.b7@example.org now")[0], replaced("A.B7@EXAMPLE.ORG wrote")[0]
    assert one.split()[1].lower() == two.split()[0].lower()
    assert surrogates.replace_entities(TEXT, b"other" * 5)[0] != replaced(TEXT)[0]


@pytest.mark.parametrize("sizes", [[3, 2], [2, 3, 2], [10, 10], [26, 10], [4]])
def test_numbers_are_permuted(sizes):
    every = [surrogates._permuted(list(d), sizes, KEY, ("x", 0)) for d in itertools.product(*map(range, sizes))]
    assert len(set(map(tuple, every))) == math.prod(sizes)
    assert all(d < n for digits in every for d, n in zip(digits, sizes))


def test_distinct_names_stay_distinct():
    people = [f"Frau {chr(65 + i)}{chr(97 + j)}ler" for i in range(12) for j in range(5)]
    text, _ = replaced(", ".join(people))
    assert len(set(text.split(", "))) == len(people)


def test_nobody_becomes_somebody_else_in_the_text():
    surnames = surrogates.SURNAMES["latin", "m"].split()
    for i, other in enumerate(surnames):
        text, _ = replaced(f"Mr Smith left. Then {other} arrived with {surnames[i - 1]}. Smith stayed.")
        first, again = re.fullmatch(rf"Mr ([\w-]+) left\. Then {other} arrived with {surnames[i - 1]}\. ([\w-]+) stayed\.", text).groups()
        assert first == again and first not in (other, surnames[i - 1], "Smith")
    crowded, _ = replaced("Mr Smith met " + ", ".join(surnames))
    assert crowded.split()[1] not in surnames


def luhn_holds(number):
    digits = [int(c) for c in number if c.isdigit()][::-1]
    return (sum(digits[::2]) + sum(int(c) for d in digits[1::2] for c in str(2 * d))) % 10 == 0


def test_check_digits_are_right_where_they_were():
    numbers = [f"4111 1111 1{i:03} 111{last}" for i in range(30) for last in range(10)]
    cards = [replaced(f"card {n} used")[0][5:-5] for n in numbers]
    assert len(set(cards)) == len(cards) and not set(cards) & set(numbers)
    assert [luhn_holds(n) for n in numbers] == [luhn_holds(n) for n in cards]
    account = replaced("to DE89 3704 0044 0532 0130 00 today")[0][3:-6]
    moved = account.replace(" ", "")
    assert account[:2] == "DE" and account != "DE89 3704 0044 0532 0130 00"
    assert int("".join(str(int(c, 36)) for c in moved[4:] + moved[:4])) % 97 == 1


@pytest.mark.parametrize("number", ["555.123.4567", "1-800-555-0199", "0171 2345678", "030/1234567"])
def test_phone_forms(number):
    text, kinds = replaced(f"Call {number} now.")
    assert kinds == ["phone"] and number not in text
    assert re.sub(r"\d", "0", text) == re.sub(r"\d", "0", f"Call {number} now.")


def test_gender_and_script():
    text, _ = replaced("Госпожа Иванова, Mrs. Jane MILLER")
    first, second = text.split(", ")
    assert first.split()[1] in surrogates.SURNAMES["cyrillic", "f"]
    assert second.split()[1] in surrogates.GIVEN_NAMES["latin", "f"] and second.split()[2].isupper()


@pytest.mark.parametrize("text", [
    "", "Version 4.0, section 1.2.3 of 2024-01-02.", "See page 123-45 or call-center; 50 %", "The token was lost: secretary",
    "999.1.1.1 is no address", "Missing persons", "Mr über kam", "Pi is 3.141.592.6535", "1234567 pieces at 3 p.m.",
])
def test_clean_texts_stay(text):
    assert replaced(text) == (text, [])


def test_column(spark):
    docs = with_odd_columns(documents(spark, [None, "", TEXT, TEXT, "clean " * 50_000]))
    found = docs.select("doc_id", surrogates.with_surrogates(docs, "key").alias("d")).orderBy("doc_id").collect()
    assert [r["d"]["text"] for r in found[:2]] == [None, ""] and found[2]["d"] == found[3]["d"] != TEXT
    assert found[4]["d"]["text"] == "clean " * 50_000 and found[0]["d"]["kinds"] == []
    assert empty_like(docs).select(surrogates.with_surrogates(docs, "key")).count() == 0
