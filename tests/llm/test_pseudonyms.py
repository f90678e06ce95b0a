"""Pseudonyms keep formats, links and validity. All personal data here is made up."""

from __future__ import annotations

import datetime as dt
import re

from hoopcast.llm.pseudonyms import pseudonymize

VALUES = {
    "bob.67@mail6.example.com": r"[a-z]{3}\.\d\d@mail6\.example\.com",
    "+1 (456) 555-2186": r"\+1 \(\d{3}\) \d{3}-\d{4}",
    "42.144.35.254": r"\d{1,3}(\.\d{1,3}){3}",
    "4041894974608795": r"\d{16}",
    "4041-8949-7460-8795": r"\d{4}-\d{4}-\d{4}-\d{4}",
    "2024-02-29": r"\d{4}-\d\d-\d\d",
    "123-45-6789": r"\d{3}-\d\d-\d{4}",
    "(555) 123-4567": r"\([1-9]\d\d\) \d{3}-\d{4}",
    "555-123-4567": r"[1-9]\d\d-\d{3}-\d{4}",
    "+49 30 1234567": r"\+49 [1-9]\d \d{7}",
    "+49 (0)30 1234567": r"\+49 \(0\)[1-9]\d \d{7}",
    "030/1234567": r"0[1-9]\d/\d{7}",
    "+33 6 12 34 56 78": r"\+33 [1-9]( \d\d){4}",
    "06 12 34 56 78": r"0[1-9]( \d\d){4}",
    "+34 612 345 678": r"\+34 [1-9]\d\d \d{3} \d{3}",
    "612 34 56 78": r"[1-9]\d\d( \d\d){3}",
    "020 7946 0958": r"0[1-9]\d \d{4} \d{4}",
    "14.03.1985": r"[0-3]\d\.[01]\d\.\d{4}",
    "14/03/1985": r"[0-3]\d/[01]\d/\d{4}",
    "4.3.1985": r"[1-3]?\d\.1?\d\.\d{4}",
    "DE89 3704 0044 0532 0130 00": r"DE\d\d( \d{4}){4} \d\d",
    "GB29NWBK60161331926819": r"GB\d\d[A-Z]{4}\d{14}",
    "3782 822463 10005": r"\d{4} \d{6} \d{5}",
}
KEPT = ["4041894974608796", "999.1.1.1", "2024-02-30", "version 2.0.", "no numbers", "",
        "31.02.1985", "DE88 3704 0044 0532 0130 00", "3782 822463 10006", "1 234 567 890", "12.5 of 2000"]


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def replaced(spark, texts, key="k"):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [(r.text, r.n_values) for r in pseudonymize(docs, key).orderBy("doc_id").collect()]


def test_formats_stay_and_equal_values_stay_equal(spark):
    first = [t for t, _ in replaced(spark, VALUES)]
    for (value, shape), new in zip(VALUES.items(), first):
        assert re.fullmatch(shape, new) and new != value
    assert luhn(first[3]) and first[4].replace("-", "") == first[3]
    assert all(int(x) < 256 for x in first[2].split("."))
    dt.date.fromisoformat(first[5])
    new = dict(zip(VALUES, first))
    digits = lambda value: re.sub(r"\D", "", new[value])
    assert digits("+49 30 1234567")[2:] == digits("+49 (0)30 1234567")[3:] == digits("030/1234567")[1:]
    assert dt.datetime.strptime(new["14.03.1985"], "%d.%m.%Y") == dt.datetime.strptime(
        new["14/03/1985"], "%d/%m/%Y")
    assert luhn(digits("3782 822463 10005"))
    for value in ("DE89 3704 0044 0532 0130 00", "GB29NWBK60161331926819"):
        plain = new[value].replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1
    inside = replaced(spark, [f"a {v}, b {v}\nc" for v in VALUES])
    assert inside == [(f"a {n}, b {n}\nc", 2) for n in first]
    assert all(a != b for a, (b, _) in zip(first, replaced(spark, VALUES, "other key")))


def test_other_texts_stay(spark):
    assert replaced(spark, [*KEPT, None]) == [(t, 0) for t in [*KEPT, None]]


def test_days_are_permuted_without_collisions(spark):
    days = [str(dt.date(2000, 1, 1) + dt.timedelta(i)) for i in range(3000)]
    new = replaced(spark, [" ".join(days)])[0][0].split(" ")
    assert len(set(new)) == len(days)
    assert all("1900-01-01" <= d <= "2100-01-01" for d in new)


def test_clashing_columns_and_empty_tables(odd_docs, no_docs):
    assert pseudonymize(odd_docs, "k").count() == odd_docs.count()
    assert pseudonymize(no_docs, "k").count() == 0
