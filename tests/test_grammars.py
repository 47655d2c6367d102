"""Amount, statement-date and description rules agree with plain-Python readings of them.

Random text is drawn from the characters the grammars care about, so most
samples are near misses: stray signs, doubled dots, exponents, blanks,
impossible days and wrong month-name case.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerflow.functions import (
    classify_payment_method,
    extract_account_name,
    extract_txn_id,
    is_budget_amount_text,
    parse_amount,
    parse_statement_date,
)

SPACES = " \t "
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def python_amount(text: str | None) -> int | None:
    """Whole rupees by the grammar: sign, digits with at most one dot, optional exponent."""
    if text is None:
        return None
    t = text.strip()
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    try:
        value = int(Decimal(t))  # int() truncates toward zero
    except (InvalidOperation, OverflowError, ValueError):
        return None
    return value if -(2**63) <= value < 2**63 else None


def python_statement_date(text: str | None) -> dt.date | None:
    """The first layout that matches the stripped text and names a real day."""
    if text is None:
        return None
    t = text.strip()
    patterns = [
        (r"(\d{4})-(\d{2})-(\d{2})", lambda m: (m[1], m[2], m[3])),
        (r"(\d{4})-(\d{2})-(\d{2}) ([01]\d|2[0-3]):[0-5]\d:[0-5]\d", lambda m: (m[1], m[2], m[3])),
        (r"(\d{1,2}) (" + "|".join(MONTHS) + r") (\d{4})", lambda m: (m[3], MONTHS.index(m[2]) + 1, m[1])),
        (r"(\d{1,2})-(" + "|".join(MONTHS) + r")-(\d{4})", lambda m: (m[3], MONTHS.index(m[2]) + 1, m[1])),
        (r"(\d{1,2})/(\d{1,2})/(\d{4})", lambda m: (m[3], m[1], m[2])),
    ]
    for pattern, parts in patterns:
        m = re.fullmatch(pattern, t, flags=re.ASCII)
        if m:
            y, mo, d = (int(x) for x in parts(m))
            try:
                return dt.date(y, mo, d)
            except ValueError:
                continue
    return None


amount_text = st.one_of(
    st.none(),
    st.text(alphabet="0123456789.+-eE, " + SPACES + "x", max_size=12),
    st.from_regex(r"\A[+-]?[0-9]{0,20}(\.[0-9]{0,6})?([eE][+-]?[0-9]{1,3})?\Z"),
)

date_text = st.one_of(
    st.none(),
    st.builds(
        lambda y, m, d, sep, pad: f"{pad}{y:04d}-{m:02d}-{d:02d}{sep}{pad}",
        st.integers(1900, 2100), st.integers(0, 13), st.integers(0, 32),
        st.sampled_from(["", " 00:00:00", " 23:59:59", " 24:00:00", "T00:00"]), st.sampled_from(["", " ", "\t"]),
    ),
    st.builds(
        lambda d, mon, y, sep: f"{d}{sep}{mon}{sep}{y}",
        st.integers(0, 32), st.sampled_from(MONTHS + ["mar", "MAR", "Sept", "Foo"]), st.integers(1990, 2030),
        st.sampled_from([" ", "-", "/"]),
    ),
    st.builds(lambda m, d, y: f"{m}/{d}/{y}", st.integers(0, 13), st.integers(0, 32), st.integers(1990, 2030)),
    st.text(alphabet="0123456789-/: JanFebMar", max_size=14),
)


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(amount_text, min_size=1, max_size=40))
def test_amount_grammar(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[1] for r in df.select("i", parse_amount("t")).orderBy("i").collect()]
    assert got == [python_amount(t) for t in texts]


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789.+- e", max_size=8)), min_size=1, max_size=30))
def test_budget_text_grammar(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[1] for r in df.select("i", is_budget_amount_text("t")).orderBy("i").collect()]
    expected = [bool(t is not None and re.fullmatch(r"[0-9]+\.?[0-9]*|\.[0-9]+", t)) for t in texts]
    assert got == expected


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(date_text, min_size=1, max_size=40))
def test_statement_date_grammar(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[1] for r in df.select("i", parse_statement_date("t")).orderBy("i").collect()]
    assert got == [python_statement_date(t) for t in texts]


# Descriptions made up for the tests, with their id, counterparty and payment method worked out by hand.
DESCRIPTIONS = [
    (None, None, "Unknown", "Unknown"),
    ("", None, "Unknown", "Unknown"),
    ("UPI/DR/ 42 /Café\tRoad/x", "42", "Café\tRoad", "UPI"),
    ("upi/dr/7", "7", "Unknown", "UPI"),
    ("POS debit card/1/22/SHOP", "22", "Debit Card", "Unknown"),
    ("CREDIT CARD/NEFT/9/X", "9", "Credit Card", "NEFT"),
    ("CDM SERVICE CHARGES", None, "Unknown", "Service Charges"),
    ("cdm/a/b/ c ", "b", "c", "Money Transfer"),
    ("x/y//JUPITER", "", "JUPITER", "UPI"),
    ("IMPS/ATM/1/z", "1", "z", "ATM"),
    ("Cheque/neft/5/ ", "5", "", "Cheque"),
]


def test_description_rules(spark):
    df = spark.createDataFrame([(i, case[0]) for i, case in enumerate(DESCRIPTIONS)], "i int, t string")
    rows = df.select("i", extract_txn_id("t"), extract_account_name("t"), classify_payment_method("t")).orderBy("i").collect()
    assert [tuple(r)[1:] for r in rows] == [case[1:] for case in DESCRIPTIONS]


def test_exponents_are_truncated_not_rounded(spark):
    cases = {"9999999999999999999e-19": 0, "-12.5e1": -125, ".05e2": 5, "1e3": 1000, "0e99999999999": 0, "1e-400": 0, "1e19": None}
    df = spark.createDataFrame([(t,) for t in cases], "t string")
    assert {r[0]: r[1] for r in df.select("t", parse_amount("t")).collect()} == cases


def test_budget_text_has_no_line_feed(spark):
    assert not spark.createDataFrame([("12\n",)], "t string").select(is_budget_amount_text("t")).first()[0]
