"""Forms in which identifiers are written. All of them are made up."""

from __future__ import annotations

import re

import numpy as np
import pytest

from starloom.llm import privacy


def hidden(spark, texts):
    return [r.text for r in privacy.pseudonymize(spark.createDataFrame([(t,) for t in texts], "text string"), "k").collect()]


def test_dates_of_all_years(spark):
    texts = ["2031-05-17", "1899-12-31", "0001-01-01", "9999-12-31", "1980-02-29", "29/02/1980", "02/29/1980", "2023-02-29", "31/31/1980"]
    found = hidden(spark, texts)
    assert all(a != b for a, b in zip(found[:7], texts)) and found[7:] == texts[7:]
    y, m, d = found[4].split("-")
    assert found[5:7] == [f"{d}/{m}/{y}", f"{m}/{d}/{y}"]
    years = [f"{y:04}-{m:02}-01" for y in (1, 24, 25, 1924, 1925, 2024, 2025, 9925, 9999) for m in range(1, 13)]
    moved = hidden(spark, years)
    assert len(set(moved)) == len(years) and all(re.fullmatch(r"\d{4}-\d\d-\d\d", x) for x in moved)


def test_cards_beside_other_numbers(spark):
    card = "4111 1111 1111 1111"
    texts = [card, f"{card} 12/27", f"qty 2 {card}", f"2024 {card}", f"{card} 123", f"{card} {card}", "4111111111111111 123", "3782 822463 10005 7"]
    found = hidden(spark, texts)
    new = found[0]
    assert new != card and found[1:6] == [t.replace(card, new) for t in texts[1:6]]
    assert found[6] == new.replace(" ", "") + " 123"
    assert re.fullmatch(r"\d{4} \d{6} \d{5} 7", found[7]) and found[7] != texts[7]
    assert hidden(spark, ["4111 1111 1111 1112"]) == ["4111 1111 1111 1112"]


@pytest.mark.parametrize(
    "phone",
    ["+44 20 7946 0958", "+49 30 901820", "+33 1 23 45 67 89", "+34 612 345 678", "555 123 4567", "01 23 45 67 89", "030 901820", "612 345 678", "+49 (30) 901820"],
)
def test_phones_of_several_countries(spark, phone):
    found = hidden(spark, [f"call {phone}, or not", "it cost 700 000 000 in 2024"])
    assert phone not in found[0] and re.sub(r"\d", "0", found[0]) == re.sub(r"\d", "0", f"call {phone}, or not")
    assert found[1] == "it cost 700 000 000 in 2024"


def test_one_pseudonym_for_all_spellings_of_a_phone_number(spark):
    found = hidden(spark, ["+1 555 123 4567", "555-123-4567", "+15551234567", "(555) 123-4567", "555 123 4567"])
    assert len({re.sub(r"\D", "", re.sub(r"^\+1", "", x)) for x in found}) == 1
    berlin = hidden(spark, ["+49 30 901820", "030 901820", "+49 (0)30 901820", "+4930901820"])
    assert len({re.sub(r"\D", "", re.sub(r"^\+49", "", x)).removeprefix("0") for x in berlin}) == 1


def test_tables_of_numbers_stay(spark):
    random = np.random.default_rng(0)
    rows = [" ".join(map(str, random.integers(1000, 10_000, 5))) for _ in range(300)]
    small = " ".join(map(str, random.integers(0, 1000, 2000)))
    assert hidden(spark, ["\n".join(rows), small]) == ["\n".join(rows), small]


def test_very_many_numbers_in_one_text(spark):
    texts = [" ".join(map(str, range(start, start + 100_000))) for start in (1, 100_000)]
    texts += ["1234 " * 100_000, "1-" * 100_000, "1." * 100_000, "+" * 100_000]
    assert hidden(spark, texts) == texts


def test_a_list_of_cards(spark):
    """Card numbers that are made up but valid, on lines of their own and beside each other."""
    cards = ["4111 1111 1111 1111", "5500 0000 0000 0004", "4929 9636 8986 1572"]
    new = hidden(spark, cards)
    assert hidden(spark, ["\n".join(cards), " ".join(cards), f"2023 {cards[0]} 2024"]) == ["\n".join(new), " ".join(new), f"2023 {new[0]} 2024"]
    assert all(a != b and a[:4] == b[:4] for a, b in zip(cards, new)) and hidden(spark, ["9111 1111 1111 1119"]) == ["9111 1111 1111 1119"]


def test_the_key_is_a_setting(spark):
    assert privacy.session_key(spark) != privacy.session_key(spark)
    spark.conf.set(privacy.KEY_SETTING, "k")
    try:
        assert privacy.session_key(spark) == "k"
    finally:
        spark.conf.unset(privacy.KEY_SETTING)
