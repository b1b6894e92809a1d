"""Pseudonyms: permutations without collisions, formats that stay valid, links that stay whole."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from creditlake.llm.pseudonyms import DAY_PARTS, permuted, permuted_digits, pseudonymise


def luhn(number):
    digits = [int(c) for c in number if c.isdigit()][::-1]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def texts(spark, *rows, key="k"):
    return [r.text for r in pseudonymise(spark.createDataFrame([(t,) for t in rows], "text string"), key).collect()]


def test_every_domain_is_permuted_without_collisions(spark):
    digits = spark.range(1000).select(permuted_digits(F.lpad(F.col("id").cast("string"), 3, "0"), F.lit("k"), "x").alias("d"))
    assert sorted(r.d for r in digits.collect()) == [f"{i:03}" for i in range(1000)]
    lefts, rights = DAY_PARTS
    days = spark.range(lefts * rights).select(
        permuted(F.floor(F.col("id") / rights), F.col("id") % rights, F.lit(lefts), F.lit(rights), F.lit("k"), "d").alias("p")
    )
    assert days.distinct().count() == lefts * rights
    assert days.where(f"p.a between 0 and {lefts - 1} and p.b between 0 and {rights - 1}").count() == lefts * rights


def test_values_keep_their_format(spark):
    # invented numbers; the cards pass or fail the check digit on purpose
    (out,) = texts(spark, "4417744280351547|4417 7442 8035 1547|+1 (017) 555-7713|176.5.4.255|2024-02-29|12/31/1999|01.02.2003|123-45-6789")
    card, spaced, phone, address, iso, us, dotted, social = out.split("|")
    assert luhn(card) and len(card) == 16 and card != "4417744280351547"
    assert spaced.replace(" ", "") == card and [len(x) for x in spaced.split(" ")] == [4] * 4
    assert phone[:4] == "+1 (" and phone[7:9] == ") " and phone[12] == "-" and phone != "+1 (017) 555-7713"
    assert all(0 <= int(x) < 256 for x in address.split("."))
    assert 1800 <= date.fromisoformat(iso).year < 2200
    assert us[2] == us[5] == "/" and dotted[2] == dotted[5] == "." and [len(x) for x in social.split("-")] == [3, 2, 4]


def test_every_way_of_writing_is_found(spark):
    # invented numbers and dates
    phones = ["+14155550132", "(212) 555-0134", "212-555-0134", "212 5550134", "+44 20 7946 0958", "+49 30 12345678", "030 12345678"]
    phones += ["01 23 45 67 89", "0044 20 7946 0958", "1-212-555-0134"]
    cards = ["3782 822463 10005", "4417-7442-8035-1547", "44 17 74 42 80 35 15 47", "4417744280351547"]
    dates = ["3/14/2024", "14/03/2024", "14 March 2024", "March 14th, 2024", "Mar 5, 2024", "1.2.2003", "2024-3-4", "14-Mar-2024"]
    for value, out in zip(phones + cards + dates, texts(spark, *[f"see {x}, please" for x in phones + cards + dates])):
        assert out.startswith("see ") and out.endswith(", please") and value not in out, value
        if value in cards:
            assert luhn(out) and [c.isdigit() for c in out[4:-8]] == [c.isdigit() for c in value]
    whole, dashed, abroad = texts(spark, "+12125550134", "212-555-0134", "+1 (212) 555-0134")
    assert whole[2:] == dashed.replace("-", "") == "".join(c for c in abroad if c.isdigit())[1:]


def test_cards_among_other_numbers(spark):
    # invented card number
    card = "4417 7442 8035 1547"
    docs = spark.createDataFrame([(f"12 {card}",), (f"{card} 123",), (f"{card} {card}",)], "text string")
    rows = pseudonymise(docs, "k").collect()
    assert [r.n_replaced for r in rows] == [1, 1, 2]
    assert not any(card in r.text for r in rows) and rows[0].text[:3] == "12 " and rows[1].text[-4:] == " 123"


def test_values_that_fail_their_check_stay(spark):
    plain = ["4417744280351548", "999.1.1.1", "2023-02-30", "1.2.3.4.5", "12345", "version 3.0", "2147483647", "order 2024567890", "0301234567", "1700000000", "", "a@b", None, "x " * 90_000]
    assert texts(spark, *plain) == plain


def test_equal_values_stay_linked_and_nothing_private_is_left(spark):
    # invented address and token
    mail, token = "Jo.é90@mail2.example.com", "04dbebab91ab85687d33eeaaf9ac699e1188f962"
    first, second = texts(spark, f"{mail} wrote", f'by {mail}, token = "{token}".')
    assert first.split()[0] in second and mail not in first + second and token not in second
    assert texts(spark, f"{mail} wrote", key="other")[0] != first


def test_clashing_columns_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "+1 (017) 555-7713", "mine", 9)], "doc_id long, text string, found string, n_replaced int")
    out = pseudonymise(docs, "k")
    assert out.columns == ["doc_id", "text", "found", "n_replaced"]
    assert (out.first().found, out.first().n_replaced) == ("mine", 1)
    assert pseudonymise(docs.limit(0), "k").collect() == []


def test_bank_accounts_stay_valid(spark):
    # the published example numbers of three countries; the last one has a wrong check digit
    accounts = ["DE89 3704 0044 0532 0130 00", "GB29NWBK60161331926819", "NO9386011117947"]
    value = lambda number: int("".join(str(int(c, 36)) for c in number[4:] + number[:4]))
    outs = texts(spark, *[f"to {x} THE bank" for x in accounts], "to DE88370400440532013000 today")
    for account, out in zip(accounts, outs):
        new = out[3:-9]
        assert out == f"to {new} THE bank" and new != account and new[:2] == account[:2]
        assert [c.isdigit() for c in new] == [c.isdigit() for c in account]
        assert value(new.replace(" ", "")) % 97 == 1
    assert outs[3] == "to DE88370400440532013000 today"
    spaced, whole = texts(spark, accounts[0], accounts[0].replace(" ", ""))
    assert spaced.replace(" ", "") == whole


def test_phone_words_make_plain_digits_a_phone_number(spark):
    # invented number
    (out,) = texts(spark, "Tel. 2125550134")
    assert out.startswith("Tel. ") and "2125550134" not in out


def test_the_key_is_in_no_plan(spark):
    docs = spark.createDataFrame([("+1 (017) 555-7713",)], "text string")  # invented number
    out = pseudonymise(docs, "open-sesame")
    out.collect()
    assert "open-sesame" not in out._jdf.queryExecution().toString()
    with pytest.raises(ValueError):
        pseudonymise(docs, "")
