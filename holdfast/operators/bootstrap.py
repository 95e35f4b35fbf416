"""Bootstrap confidence intervals for the AUC, without rescanning the data for each resample."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.draws import SEED
from holdfast.operators.metrics import RUN_KEYS, concordant_pairs, count_labels_by_score
from holdfast.operators.ordering import with_running_totals

BINS_PER_LOGIT = 16


def _scaled_rank_bounds(count_col: str) -> Column:
    """Sum a score's start and end ranks within one class, binned on a logit scale that is finest in the tails."""
    start = F.col(f"{count_col}_before")
    total = F.col(f"{count_col}_total")
    return sum(
        F.floor(BINS_PER_LOGIT * F.log((rank + 0.5) / (total - rank + 0.5)))
        for rank in (start, start + F.col(count_col))
    )


def _bin_scores(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Bin adjacent scores, keeping exact concordant pair counts. A trillion rows yield under 4,000 bins."""
    counts = with_running_totals(
        count_labels_by_score(scored, group_cols),
        group_cols,
        ["score"],
        ["churners", "stayers"],
    )
    return (
        counts.where((F.col("churners_total") > 0) & (F.col("stayers_total") > 0))
        .groupBy(
            *group_cols,
            (_scaled_rank_bounds("churners") + _scaled_rank_bounds("stayers")).alias(
                "cell"
            ),
        )
        .agg(
            F.sum("churners").alias("churners"),
            F.sum("stayers").alias("stayers"),
            F.sum(concordant_pairs(F.col("stayers_before"))).alias("won"),
        )
    )


def bootstrap_auc_intervals(
    scored: DataFrame,
    group_cols: Sequence[str] = RUN_KEYS,
    confidence: float = 0.95,
    num_resamples: int = 1000,
    seed: int = SEED,
) -> DataFrame:
    """Return the exact ``auc`` and its bootstrap bounds ``auc_low`` and ``auc_high`` per group with both classes.

    Resampling rows with replacement only changes the row count in each bin of adjacent scores,
    so Spark aggregates each group into bins and each resample is one multinomial draw over them.
    """
    keys = list(group_cols)

    def bootstrap_group(bins: pd.DataFrame) -> pd.DataFrame:
        positives, negatives, concordant = (
            bins.sort_values("cell")[["churners", "stayers", "won"]].to_numpy(float).T
        )
        concordant_in_bin = concordant - positives * (negatives.cumsum() - negatives)
        bin_auc = (concordant_in_bin / np.maximum(positives * negatives, 1)).clip(0, 1)
        counts = np.concatenate([positives, negatives])
        samples = np.random.default_rng(seed).multinomial(
            int(counts.sum()), counts / counts.sum(), num_resamples
        )
        sampled_pos, sampled_neg = np.hsplit(samples.astype(float), 2)
        sampled_concordant = (
            sampled_pos * (sampled_neg.cumsum(axis=1) - sampled_neg * (1 - bin_auc))
        ).sum(axis=1)
        pair_counts = sampled_pos.sum(axis=1) * sampled_neg.sum(axis=1)
        aucs = (
            sampled_concordant[pair_counts > 0] / pair_counts[pair_counts > 0]
        ).clip(0, 1)
        low, high = np.quantile(aucs, [(1 - confidence) / 2, (1 + confidence) / 2])
        exact_auc = concordant.sum() / (positives.sum() * negatives.sum())
        return bins[keys].head(1).assign(auc=exact_auc, auc_low=low, auc_high=high)

    auc_cols = [F.lit(0.0).alias(name) for name in ("auc", "auc_low", "auc_high")]
    return (
        _bin_scores(scored, group_cols)
        .groupBy(*group_cols)
        .applyInPandas(bootstrap_group, scored.select(*group_cols, *auc_cols).schema)
    )
