"""Recommend new activities for a company based on activity co-occurrence across companies."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sectorscope.learning.companions import fit_cooccurrence_model
from sectorscope.operators.baskets import build_baskets, merge_identical_baskets
from sectorscope.operators.joins import join_skewed
from sectorscope.scratch import checkpoint


def get_company_activities(facts: DataFrame) -> DataFrame:
    """Return the distinct activities in which each company has ever had positive revenue."""
    return (
        facts.where(F.col("revenue") > 0)
        .select("registry_code", "activity_code")
        .dropna()
        .distinct()
    )


def with_holdout_activity(activities: DataFrame) -> DataFrame:
    """Add `hidden_code`, a deterministically chosen holdout activity, for companies with two or more activities."""
    company_window = Window.partitionBy("registry_code")
    row_hash = F.md5(F.concat_ws(":", "registry_code", "activity_code"))
    holdout = F.when(
        F.count("*").over(company_window) > 1,
        F.min_by("activity_code", row_hash).over(company_window),
    )
    return activities.withColumn("hidden_code", holdout)


def recommend_activities(activities: DataFrame, k: int) -> DataFrame:
    """Return the top `k` new activities for each company, using `fit_cooccurrence_model`.

    An activity's score is the sum of its affinities with the company's existing activities. Ties are
    broken in favour of the activity with more companies.
    """
    company_baskets = checkpoint(
        build_baskets(activities, "registry_code", "activity_code")
    )
    # Companies with the same activities get the same recommendations, so each distinct basket is scored once.
    baskets = checkpoint(merge_identical_baskets(company_baskets))
    model = fit_cooccurrence_model(baskets)

    def get_top_k(basket: np.ndarray) -> list[str]:
        ranking = np.lexsort((-model.holders, -model.affinities(basket)))
        return model.codes[ranking[: min(k, len(model.codes) - len(basket))]].tolist()

    @F.pandas_udf("array<string>")
    def top_k_udf(items: pd.Series) -> pd.Series:
        return items.map(get_top_k)

    joined = join_skewed(
        company_baskets,
        baskets.select("items", top_k_udf("items").alias("best")),
        ["items"],
        "left",
    )
    ranked = joined.select(
        "registry_code", F.posexplode_outer("best").alias("rank_no", "activity_code")
    )
    return ranked.dropna(subset="rank_no").withColumn("rank_no", F.col("rank_no") + 1)
