"""Usage features with median imputation for missing measures, because filling with zero understates usage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.numbers import finite_or_null, integer_divide
from holdfast.operators.cleaning import drop_keyless
from holdfast.operators.ordering import with_running_totals
from holdfast.operators.quantiles import quantile
from holdfast.runtime import broadcast_if_small, materialize

MEASURES = {"minutes": "call_duration_mins", "megabytes": "data_usage_mb"}
SKEWED_ACCOUNT_ROWS = 20_000


def _median(column: str) -> Column:
    """Return a sort-based median aggregate, which is faster on small groups than Spark's hash-based ``median``."""
    values = F.sort_array(F.collect_list(column))
    middle = [
        F.get(values, integer_divide(F.count(column) - offset, 2).cast("int"))
        for offset in (1, 0)
    ]
    return (middle[0].cast("double") + middle[1].cast("double")) / 2


def _summarize_small_accounts(usage: DataFrame) -> DataFrame:
    """Compute the row count and each measure's count, sum and median per user, for accounts that fit in memory."""
    agg_exprs = [
        agg_func(unit).alias(f"{unit}_{name}")
        for unit in MEASURES
        for name, agg_func in (("known", F.count), ("sum", F.sum), ("median", _median))
    ]
    # An exact median needs every value, so partial aggregation before the shuffle would save nothing.
    return (
        usage.repartition("user_id")
        .groupBy("user_id")
        .agg(F.count("*").alias("rows"), *agg_exprs)
    )


def _summarize_skewed_accounts(usage: DataFrame, skewed_users: DataFrame) -> DataFrame:
    """Compute each measure's count, sum and median per skewed account and globally (the ``pooled`` row).

    These groups are reduced to counts per value, which are then sorted across the cluster.
    """
    skewed_user_id = F.when(F.col("rows").isNotNull(), F.col("user_id"))
    pooled_flags = F.when(F.isnull("user_id"), F.lit([True])).otherwise(
        F.lit([True, False])
    )
    value_counts = (
        usage.join(skewed_users, "user_id", "left")
        .select(skewed_user_id.alias("user_id"), *MEASURES)
        .unpivot("user_id", list(MEASURES), "unit", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("user_id", "unit", "value")
        .agg(F.count("*").alias("rows"))
        .withColumn("pooled", F.explode(pooled_flags))
        .withColumn("user_id", F.when(F.col("pooled"), "").otherwise(F.col("user_id")))
        .groupBy("pooled", "user_id", "unit", "value")
        .agg(F.sum("rows").alias("rows"))
    )
    return (
        with_running_totals(
            value_counts, ["pooled", "user_id", "unit"], ["value"], ["rows"]
        )
        .groupBy("pooled", "user_id", "unit")
        .agg(
            F.sum("rows").alias("known"),
            F.sum(F.col("value").cast("double") * F.col("rows")).alias("sum"),
            quantile(0.5).alias("median"),
        )
        .groupBy("pooled", "user_id")
        .pivot("unit", list(MEASURES))
        .agg(*[F.max(name).alias(name) for name in ("known", "sum", "median")])
    )


def impute_with_median(
    log: DataFrame, skew_threshold: int = SKEWED_ACCOUNT_ROWS
) -> DataFrame:
    """Return total minutes and mean megabytes per user, with counts of imputed values.

    Null, NaN and infinite values are replaced by the user's exact median, falling back to the global median, then 0.
    Accounts with more than ``skew_threshold`` rows are never collected into a single task.
    """
    usage = drop_keyless(log).select(
        "user_id",
        *[
            finite_or_null(F.col(measure)).alias(unit)
            for unit, measure in MEASURES.items()
        ],
    )
    row_counts = usage.groupBy("user_id").agg(F.count("*").alias("rows"))
    skewed_users = broadcast_if_small(row_counts.filter(F.col("rows") > skew_threshold))
    large_group_stats = materialize(_summarize_skewed_accounts(usage, skewed_users))
    global_stats = large_group_stats.filter("pooled").first()
    skewed_stats = skewed_users.join(
        large_group_stats.filter(~F.col("pooled")).drop("pooled"), "user_id", "left"
    )
    user_stats = _summarize_small_accounts(
        usage.join(skewed_users, "user_id", "left_anti")
    ).unionByName(skewed_stats)

    def count_missing(unit: str) -> Column:
        return F.col("rows") - F.zeroifnull(f"{unit}_known")

    def imputed_total(unit: str) -> Column:
        median_col = f"{unit}_median"
        fill_value = F.coalesce(
            median_col, F.lit(global_stats and global_stats[median_col]), F.lit(0.0)
        )
        return F.zeroifnull(f"{unit}_sum") + count_missing(unit) * fill_value

    return user_stats.select(
        "user_id",
        imputed_total("minutes").alias("total_call_duration"),
        (imputed_total("megabytes") / F.col("rows")).alias("avg_data_usage"),
        *[count_missing(unit).alias(f"filled_{unit}") for unit in MEASURES],
    )
