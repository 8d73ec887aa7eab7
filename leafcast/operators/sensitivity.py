"""Look up and impute the pest sensitivity ratings of crop varieties."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    inline,
    lit,
    median,
    struct,
)

from leafcast.domain import RATED_PESTS, plain_name
from leafcast.operators.frames import broadcast_if_small

_IMPUTATION_STRATEGIES = {"median": median, "mean": avg, "min": F.min, "max": F.max}


def _unpivot_ratings(variety_ratings: DataFrame) -> DataFrame:
    ratings = [
        struct(
            lit(pest).alias("skadegorare"), col(plain_name(pest)).alias("sensitivity")
        )
        for pest in RATED_PESTS
    ]
    return variety_ratings.select(
        col("variety").alias("sortnamn"), inline(array(*ratings))
    )


def with_sensitivity(df: DataFrame, variety_ratings: DataFrame) -> DataFrame:
    """Add ``sensitivity`` by variety (``sortnamn``) and pest (``skadegorare``), null if unrated."""
    ratings = broadcast_if_small(_unpivot_ratings(variety_ratings))
    return df.join(ratings, ["sortnamn", "skadegorare"], "left")


def impute_sensitivity(
    df: DataFrame, variety_ratings: DataFrame, strategy: str = "median"
) -> DataFrame:
    """Impute null ``sensitivity`` from the pest's aggregate rating and add a ``was_filled`` flag."""
    if strategy not in _IMPUTATION_STRATEGIES:
        raise ValueError(
            f"unknown fill {strategy!r}; choose from {list(_IMPUTATION_STRATEGIES)}"
        )
    fill_value = (
        _IMPUTATION_STRATEGIES[strategy]("sensitivity").cast("double").alias("typical")
    )
    pest_defaults = (
        _unpivot_ratings(variety_ratings).groupBy("skadegorare").agg(fill_value)
    )
    imputed_cols = {
        "sensitivity": coalesce("sensitivity", "typical"),
        "was_filled": col("sensitivity").isNull() & col("typical").isNotNull(),
    }
    # Safe to broadcast: one row for each of the five rated pests.
    joined = df.join(broadcast(pest_defaults), "skadegorare", "left")
    return joined.withColumns(imputed_cols).drop("typical")
