"""Parsing and validation of raw card-transaction lines.

A line is ``txn_id,txn_time,city,customer_id,account_id,card_id,amount``.
Its fields are the comma-separated parts after removing one trailing
carriage return.  Lines with exactly seven fields are *used* by the fraud
rules; a used line is *valid* when its time and amount parse and its
customer and card are non-empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brook.functions.text import strip_one_cr
from brook.functions.time import parse_utc_seconds

TXN_FIELDS = ["txn_id", "txn_time", "city", "customer_id", "account_id", "card_id", "amount"]
AMOUNT_PATTERN = r"^-?[0-9]+\z"


def field_count(line_col: str = "line") -> Column:
    """Number of comma-separated fields, counted without splitting the line.

    Filters on it are pushed below the projection that splits, so counting
    commas keeps the rejected lines (and the test itself) from paying for a
    split.
    """
    text = strip_one_cr(line_col)
    return F.length(text) - F.length(F.replace(text, F.lit(","), F.lit(""))) + 1


def with_txn_fields(feed: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``n_fields`` and one text column per field (null when missing)."""
    parts = F.split(strip_one_cr(line_col), ",", -1)
    return (feed.withColumn("n_fields", field_count(line_col)).withColumn("_parts", parts)
            .select("*", *[F.get(F.col("_parts"), i).alias(name) for i, name in enumerate(TXN_FIELDS)])
            .drop("_parts"))


def is_used(n_fields="n_fields") -> Column:
    return F.col(n_fields) == 7 if isinstance(n_fields, str) else n_fields == 7


def parsed_amount(amount="amount") -> Column:
    a = F.col(amount) if isinstance(amount, str) else amount
    return F.when(a.rlike(AMOUNT_PATTERN), a.try_cast("int"))


def with_parsed_values(fields: DataFrame) -> DataFrame:
    """Add ``txn_ts`` and ``amount_int``, the parsed time and amount (null when invalid).

    They are separate columns so the validity check and the typed output
    share one parse per row.
    """
    return fields.withColumn("txn_ts", parse_utc_seconds("txn_time")).withColumn("amount_int", parsed_amount())


def rejection_reason(ts: str = "txn_ts", amount: str = "amount_int") -> Column:
    """Why a parsed line fails the layout, or null when it is valid (needs
    ``with_parsed_values``)."""
    return (F.when(F.col("n_fields") != 7, F.lit("field_count"))
            .when(F.col(ts).isNull(), F.lit("bad_txn_time"))
            .when(F.col(amount).isNull(), F.lit("bad_amount"))
            .when(F.col("customer_id") == "", F.lit("empty_customer_id"))
            .when(F.col("card_id") == "", F.lit("empty_card_id")))
