"""Hand-worked cases for the column expressions: descriptions, amounts, dates, text and ids."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerflow.functions import (
    classify_payment_method,
    extract_account_name,
    extract_txn_id,
    format_ledger_date,
    format_plain,
    format_rupees,
    is_budget_amount_text,
    normalize_category,
    parse_amount,
    parse_ledger_date,
    parse_period_key,
    parse_statement_date,
    strip_outer,
)
from conftest import plan_text
from ledgerflow.functions.dates import trailing_month_ranges
from ledgerflow.functions.ids import encode_values, surrogate_txn_id

DESCRIPTIONS = [
    # (description, id, account, method)
    ("TO TRANSFER-UPI/DR/4101/FRESH MART/x", "4101", "FRESH MART", "UPI"),
    ("imps/CR/ 77 / Acme Ltd /x", "77", "Acme Ltd", "IMPS"),
    ("NEFT/CR/88", "88", "Unknown", "NEFT"),
    ("UPI/DR//", "", "", "UPI"),
    ("ATM debit card/a/55/SHOP", "55", "Debit Card", "ATM"),
    ("CREDIT CARD paid by DEBIT CARD", None, "Debit Card", "Unknown"),
    ("credit card bill", None, "Credit Card", "Unknown"),
    ("CDM SERVICE CHARGES", None, "Unknown", "Service Charges"),
    ("cdm cheque deposit", None, "Unknown", "Money Transfer"),
    ("CHEQUE AT ATM", None, "Unknown", "Cheque"),
    ("NEFT JUPITER", None, "Unknown", "UPI"),
    ("IMPS TREATMENT", None, "Unknown", "ATM"),
    (None, None, "Unknown", "Unknown"),
    ("UPI/DR/\t0042 / Café\tRoad /note", "0042", "Café\tRoad", "UPI"),
]


def _one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")


def test_description_enrichment(spark):
    df = _one_column(spark, [d[0] for d in DESCRIPTIONS])
    rows = df.select(
        "i", extract_txn_id("v"), extract_account_name("v"), classify_payment_method("v")
    ).orderBy("i").collect()
    got = [tuple(r)[1:] for r in rows]
    assert got == [d[1:] for d in DESCRIPTIONS]


AMOUNTS = [
    # (text, whole rupees)
    ("12.9", 12),
    ("-12.9", -12),
    ("0", 0),
    (".5", 0),
    ("5.", 5),
    ("1e3", 1000),
    ("1.5E1", 15),
    ("+7", 7),
    (" 250 ", 250),
    ("\t1234.50\n", 1234),
    ("1,234.50", None),
    ("1.2.3", None),
    ("12f", None),
    ("12d", None),
    ("NaN", None),
    ("Infinity", None),
    ("₹500", None),
    ("abc", None),
    ("", None),
    (None, None),
    ("-", None),
    (".", None),
    ("9223372036854775807", 9223372036854775807),
    ("9223372036854775808", None),
    ("1e400", None),
]


def test_parse_amount(spark):
    df = _one_column(spark, [a[0] for a in AMOUNTS])
    got = [r[1] for r in df.select("i", parse_amount("v")).orderBy("i").collect()]
    assert got == [a[1] for a in AMOUNTS]


BUDGET_TEXT = [
    ("12.9", True),
    ("-12.9", False),
    ("0", True),
    (".5", True),
    ("5.", True),
    ("1e3", False),
    ("1,234.50", False),
    ("1.2.3", False),
    ("12f", False),
    ("", False),
    (" 5", False),
    (".", False),
]


def test_budget_amount_text(spark):
    df = _one_column(spark, [b[0] for b in BUDGET_TEXT])
    got = [r[1] for r in df.select("i", is_budget_amount_text("v")).orderBy("i").collect()]
    assert got == [b[1] for b in BUDGET_TEXT]


STATEMENT_DATES = [
    ("2024-03-05", dt.date(2024, 3, 5)),
    ("2024-03-05 00:00:00", dt.date(2024, 3, 5)),
    ("2024-03-05 23:59:59", dt.date(2024, 3, 5)),
    ("2024-03-05 24:00:00", None),
    ("5 Mar 2024", dt.date(2024, 3, 5)),
    ("05-Mar-2024", dt.date(2024, 3, 5)),
    ("3/5/2024", dt.date(2024, 3, 5)),
    ("12/31/2023", dt.date(2023, 12, 31)),
    ("  2024-02-29\t", dt.date(2024, 2, 29)),
    ("2023-02-29", None),
    ("31 Feb 2024", None),
    ("5 mar 2024", None),
    ("5 MAR 2024", None),
    ("2024-3-5", None),
    ("pending", None),
    ("", None),
    ("   ", None),
    (None, None),
]


def test_parse_statement_date_any_time_zone(spark):
    df = _one_column(spark, [d[0] for d in STATEMENT_DATES])
    for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = [r[1] for r in df.select("i", parse_statement_date("v")).orderBy("i").collect()]
        assert got == [d[1] for d in STATEMENT_DATES], zone
    spark.conf.set("spark.sql.session.timeZone", "UTC")


LEDGER_DATES = [
    ("03-10-98", dt.date(1998, 10, 3)),
    ("31-12-68", dt.date(2068, 12, 31)),
    ("01-01-69", dt.date(1969, 1, 1)),
    ("29-02-00", dt.date(2000, 2, 29)),
    ("1-2-24", dt.date(2024, 2, 1)),
    ("31-02-24", None),
    ("", None),
    (None, None),
    ("2024-01-01", None),
]


def test_parse_ledger_date_and_inverse(spark):
    df = _one_column(spark, [d[0] for d in LEDGER_DATES])
    rows = df.select("i", parse_ledger_date("v").alias("d")).orderBy("i").collect()
    assert [r.d for r in rows] == [d[1] for d in LEDGER_DATES]
    back = spark.createDataFrame([(dt.date(1998, 10, 3),), (dt.date(2068, 12, 31),)], "d date")
    texts = [r[0] for r in back.select(format_ledger_date("d")).collect()]
    assert texts == ["03-10-98", "31-12-68"]
    again = back.select(parse_ledger_date(format_ledger_date("d")).alias("d")).collect()
    assert [r.d for r in again] == [dt.date(1998, 10, 3), dt.date(2068, 12, 31)]


def test_parse_period_key(spark):
    df = _one_column(spark, ["2024_March", "2024_march", "2024_Mar", "March_2024", None])
    got = [r[1] for r in df.select("i", parse_period_key("v")).orderBy("i").collect()]
    assert got == [dt.date(2024, 3, 1), None, None, None, None]


def test_normalize_and_strip(spark):
    values = [" groceries ", "GROCERIES", "groceries", "Home\tRepair", "　Bills ", "\tx y\n"]
    df = _one_column(spark, values)
    rows = df.select("i", normalize_category("v"), strip_outer("v")).orderBy("i").collect()
    assert [r[1] for r in rows] == ["groceries"] * 3 + ["home\trepair", "bills", "x y"]
    assert [r[2] for r in rows] == [v.strip() for v in values]


def test_format_amounts(spark):
    df = spark.createDataFrame([(0, 1234), (1, -1234), (2, None), (3, 0), (4, 1234567)], "i int, v bigint")
    rows = df.select("i", format_plain("v"), format_rupees("v", 0), format_rupees("v", 2)).orderBy("i").collect()
    assert [tuple(r)[1:] for r in rows] == [
        ("1234", "₹1,234", "₹1,234.00"),
        ("-1234", "₹-1,234", "₹-1,234.00"),
        ("", None, None),
        ("0", "₹0", "₹0.00"),
        ("1234567", "₹1,234,567", "₹1,234,567.00"),
    ]


def test_value_encoding_is_injective(spark):
    # Tuples that naive concatenation would confuse.
    tuples = [("ab", "c"), ("a", "bc"), ("", "abc"), (None, "abc"), ("abc", None), ("abc", "")]
    df = spark.createDataFrame(tuples, "a string, b string")
    encoded = [r[0] for r in df.select(encode_values("a", "b")).collect()]
    assert len(set(encoded)) == len(tuples)


def test_surrogate_ids_depend_on_content_only(spark):
    rows = [
        ("u1", dt.date(2024, 1, 1), "x", 10, None, 1),
        ("u1", dt.date(2024, 1, 1), "x", 10, None, 2),
        ("u1", dt.date(2024, 1, 1), "x", None, 10, 1),
        ("u2", dt.date(2024, 1, 1), "x", 10, None, 1),
        ("u1", dt.date(2024, 1, 1), "x", 10, None, 1),
    ]
    df = spark.createDataFrame(rows, "u string, d date, s string, deb bigint, cred bigint, occ bigint")
    ids = [r[0] for r in df.select(surrogate_txn_id("u", "d", "s", "deb", "cred", "occ")).collect()]
    assert all(i.startswith("gen:") and len(i) == 68 for i in ids)
    assert ids[0] == ids[4]
    assert len(set(ids[:4])) == 4


@pytest.mark.parametrize(
    "as_of,expected",
    [
        (
            dt.date(2024, 3, 15),
            [
                ("Dec 2023", dt.date(2023, 12, 1), dt.date(2023, 12, 31)),
                ("Jan 2024", dt.date(2024, 1, 1), dt.date(2024, 1, 31)),
                ("Feb 2024", dt.date(2024, 2, 1), dt.date(2024, 2, 29)),
                ("Mar 2024", dt.date(2024, 3, 1), dt.date(2024, 3, 15)),
            ],
        ),
        (
            dt.date(2025, 1, 31),
            [
                ("Oct 2024", dt.date(2024, 10, 1), dt.date(2024, 10, 31)),
                ("Nov 2024", dt.date(2024, 11, 1), dt.date(2024, 11, 30)),
                ("Dec 2024", dt.date(2024, 12, 1), dt.date(2024, 12, 31)),
                ("Jan 2025", dt.date(2025, 1, 1), dt.date(2025, 1, 31)),
            ],
        ),
    ],
)
def test_trailing_month_ranges(as_of, expected):
    got = [(r.label, r.start, r.end) for r in trailing_month_ranges(as_of)]
    assert got == expected
    assert [r.position for r in trailing_month_ranges(as_of)] == [1, 2, 3, 4]


def test_expressions_stay_in_the_jvm(spark):
    df = _one_column(spark, ["UPI/DR/1/X/y"])
    plan = plan_text(
        df.select(
            parse_amount("v"), parse_statement_date("v"), extract_account_name("v"), normalize_category("v")
        )
    )
    assert "EvalPython" not in plan
