"""Detect accounts that are split across several user IDs because of inconsistent key formatting."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.operators.cleaning import drop_keyless

LOWERCASE_LETTERS = "abcdefghijklmnopqrstuvwxyz"


def normalize_account_key(key: Column) -> Column:
    """Normalize a key to Unicode NFKC, trim spaces, tabs and line breaks, and uppercase a-z."""

    @F.pandas_udf("string")
    def normalize_nfkc(keys: pd.Series) -> pd.Series:
        return keys.astype("string").str.normalize("NFKC")

    # Spark has no built-in Unicode normalization. ASCII needs none, so only non-ASCII keys are sent to the UDF.
    normalized_key = F.coalesce(
        normalize_nfkc(F.when(F.octet_length(key) > F.length(key), key)), key
    )
    return F.translate(
        F.btrim(normalized_key, F.lit(" \t\r\n")),
        LOWERCASE_LETTERS,
        LOWERCASE_LETTERS.upper(),
    )


def find_split_accounts(log: DataFrame) -> DataFrame:
    """Return one row per user ID that shares its ``account`` with another, with the account's row count and label.

    ``main_user_id`` is the key variant with the most rows, with ties broken by byte order. The log is
    aggregated first, so each window partition holds an account's key variants rather than its events.
    """
    account_window = Window.partitionBy("account")
    return (
        drop_keyless(log)
        .groupBy("user_id")
        .agg(F.count("*").alias("row_count"), F.max("churn_label").alias("top_label"))
        .withColumn("account", normalize_account_key(F.col("user_id")))
        .withColumn(
            "spellings", F.count_if(F.col("account") != "").over(account_window)
        )
        .where(F.col("spellings") > 1)
        .select(
            "user_id",
            "account",
            F.first("user_id")
            .over(account_window.orderBy(F.desc("row_count"), "user_id"))
            .alias("main_user_id"),
            "row_count",
            F.zeroifnull("top_label").alias("label"),
            F.sum("row_count").over(account_window).alias("account_rows"),
            F.zeroifnull(F.max("top_label").over(account_window)).alias(
                "account_label"
            ),
        )
    )
