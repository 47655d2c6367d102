"""Forecast of a month's spending per user and category.

A category's spending in a month is guessed from its averages over the last months
and all earlier ones. How much each average counts is learned from the months before,
for all users together: the least-squares weights of a few averages, which need only
the sums of their products.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.budgets import monthly_category_spend
from ledgerflow.session import checkpointed

#: Months whose known spending teaches the weights.
LEARNED_MONTHS = 6
#: Months that each recent average covers.
RECENT = (1, 3, 12)
AVERAGES = [*(f"last_{n}" for n in RECENT), "all_months", "user_share"]


def spending_before(spend: DataFrame, month: F.Column, months_back: int) -> DataFrame:
    """Per user and category, for ``month`` and the ``months_back`` months before it: averages of what was spent earlier.

    ``ahead`` counts the months from the described month to ``month``; ``actual`` is what was spent in the described one.
    """
    age = F.months_between(month, "period").cast("int")

    def described(ahead: int) -> F.Column:
        # Months from the spending to the described month; 0 is the described month itself.
        past = age - ahead
        return F.struct(
            F.lit(ahead).alias("ahead"),
            F.sum(F.when(past == 0, F.col("spent")).otherwise(0)).cast("double").alias("actual"),
            *[F.sum(F.when(past.between(1, n), F.col("spent") / n).otherwise(0)).alias(f"last_{n}") for n in RECENT],
            (F.sum(F.when(past > 0, F.col("spent")).otherwise(0)) / F.greatest(F.max(past), F.lit(1))).alias("all_months"),
            F.max(past).alias("first"),
        )

    # One group per category holds the sums of all described months; they become rows afterwards.
    sums = spend.groupBy("username", "category").agg(F.array(*map(described, range(months_back + 1))).alias("months"))
    sums = sums.select("username", "category", F.inline("months"))
    # A category of few months tells less than what its user spends on a category in general.
    users = sums.where("first > 0").groupBy("username", "ahead").agg(F.avg("all_months").alias("user_share"))
    return sums.where("first > 0").join(users, ["username", "ahead"]).drop("first")


def learned_weights(known: DataFrame) -> list[float]:
    """The weights of ``AVERAGES`` and a constant whose sum comes closest to ``actual``; 0 without rows."""
    terms = [F.lit(1.0), *map(F.col, AVERAGES)]
    products = [F.sum(a * b) for a in terms for b in [*terms, F.col("actual")]]
    sums = np.array([x or 0.0 for x in known.agg(*products).first()]).reshape(len(terms), -1)
    return np.linalg.lstsq(sums[:, :-1], sums[:, -1], rcond=1e-9)[0].tolist()


def forecast_month_spending(ledger: DataFrame, as_of: dt.date) -> DataFrame:
    """Expected spending in ``as_of``'s month for each user's categories with earlier spending.

    Only ledger rows dated before that month count.
    """
    month = as_of.replace(day=1)
    spend = monthly_category_spend(ledger.where(F.col("txn_date") < F.lit(month)))
    described = checkpointed(spending_before(spend, F.lit(month), LEARNED_MONTHS))
    constant, *weights = learned_weights(described.where("ahead > 0"))
    expected = sum((F.col(name) * weight for name, weight in zip(AVERAGES, weights, strict=True)), F.lit(constant))
    return described.where("ahead = 0").select(
        "username", "category", F.lit(month).alias("period"), F.greatest(expected, F.lit(0.0)).alias("forecast")
    )
