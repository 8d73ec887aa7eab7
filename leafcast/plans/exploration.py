"""Exploratory summaries of the panel and of per-series severity distributions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    greatest,
    least,
    lit,
    md5,
    posexplode,
    struct,
    try_divide,
    when,
)

from leafcast.domain import (
    BLOTCH_COLUMN,
    CROP_PESTS,
    VISIT_DATE,
    SAMPLE_SERIES,
    SEED,
    SERIES_ID,
    WEATHER_COLUMNS,
    WINTER_WHEAT,
    pest_columns,
)
from leafcast.functions.binning import bin_edges
from leafcast.operators.association import pair_statistics
from leafcast.operators.distributions import distributions, histograms, moments
from leafcast.operators.divergence import (
    divergence_bands,
    kl_divergence,
    most_divergent_pairs,
)
from leafcast.operators.features import target_column
from leafcast.operators.frames import create_small_dataframe
from leafcast.operators.quantiles import box_summary
from leafcast.operators.weather import POINT_WEATHER_COLUMNS, with_point_weather
from leafcast.runtime import materialize, run_concurrently
from leafcast.sources.tables import load_panel, load_table

# Maximum number of sampled series; a larger matrix is too big to inspect visually.
MAX_MATRIX_SIZE = 5000


def severity_week_year_pivot(
    spark: SparkSession,
    data_dir: str,
    *,
    crop: str = WINTER_WHEAT,
    pest: str = BLOTCH_COLUMN,
    years: Sequence[int] = range(2016, 2024),
) -> DataFrame:
    """Pivot mean severity to one row per ISO week and one column per year.

    Shows which years had early or severe outbreaks. A week without a value is null, not 0.
    """
    severity = col(target_column(crop, pest))
    means = [
        avg(when(F.year(VISIT_DATE) == year, severity)).alias(f"y{year}")
        for year in years
    ]
    return load_panel(spark, data_dir, crop).groupBy("iso_week").agg(*means)


def feature_box_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    crop: str = WINTER_WHEAT,
    pest: str = BLOTCH_COLUMN,
) -> DataFrame:
    """Compute exact box plot statistics for growth stage, severity and visit-day weather.

    Values more than 1.5 * IQR outside the quartiles count as outliers and are worth checking.
    """
    features = ["utvecklingsstadium", target_column(crop, pest), *POINT_WEATHER_COLUMNS]
    visits = with_point_weather(
        load_panel(spark, data_dir, crop), load_table(spark, data_dir, "point_weather")
    )
    box_stats = box_summary(
        visits.unpivot([], features, "feature", "value"), ["feature"], "value"
    )
    all_features = create_small_dataframe(spark, zip(features), "feature string")
    return all_features.join(box_stats, "feature", "left").fillna(
        0, ["n_values", "n_outliers"]
    )


def panel_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of pests, growth stage, week and weather for each crop.

    Each pair uses all rows where both values are non-null.
    """

    def compute_correlations(crop: str) -> DataFrame:
        visits = load_panel(spark, data_dir, crop)
        variables = [
            "iso_week",
            "utvecklingsstadium",
            *pest_columns(crop),
            *WEATHER_COLUMNS,
        ]
        return pair_statistics(visits, variables).select(
            lit(crop).alias("groda"),
            "variable_a",
            "variable_b",
            "n_rows",
            "correlation",
        )

    return reduce(
        DataFrame.unionByName, run_concurrently(spark, compute_correlations, CROP_PESTS)
    )


def series_moments(
    spark: SparkSession,
    data_dir: str,
    *,
    crop: str = WINTER_WHEAT,
    pest: str = BLOTCH_COLUMN,
) -> DataFrame:
    """Compute the mean, standard deviation, skewness and kurtosis of severity per series.

    These four statistics allow series of any length to be compared and clustered.
    """
    return moments(load_panel(spark, data_dir, crop), target_column(crop, pest))


def series_histograms(
    spark: SparkSession,
    data_dir: str,
    *,
    crop: str = WINTER_WHEAT,
    pest: str = BLOTCH_COLUMN,
    bins: int = 20,
) -> DataFrame:
    """Build a smoothed severity histogram over each series' own range, with one row per bin.

    No bin has probability 0, which keeps the KL divergence between any two series finite.
    """
    histogram_df = histograms(
        load_panel(spark, data_dir, crop), target_column(crop, pest), bins
    )
    bin_no = col("bin_no")
    return histogram_df.select(
        "*", posexplode("counts").alias("bin_no", "n_values")
    ).select(
        SERIES_ID,
        bin_no,
        *bin_edges(bin_no, col("lo"), col("hi"), bins),
        "n_values",
        get("distribution", bin_no).alias("probability"),
    )


def sampled_kl_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    crop: str = WINTER_WHEAT,
    pest: str = BLOTCH_COLUMN,
    bins: int = 10,
    size: int = SAMPLE_SERIES,
    seed: int = SEED,
) -> DataFrame:
    """Compute the full KL divergence matrix of a fixed-size random sample of series for a heat map.

    ``kl_scaled`` normalizes each column of the matrix by its maximum.
    """
    if size > MAX_MATRIX_SIZE:
        raise ValueError(f"a matrix holds at most {MAX_MATRIX_SIZE} series, not {size}")
    distribution_df = distributions(
        load_panel(spark, data_dir, crop), target_column(crop, pest), bins
    )
    sample = distribution_df.orderBy(
        md5(concat(lit(f"{seed}:"), SERIES_ID)), SERIES_ID
    ).limit(size)
    a, b = col("a"), col("b")
    kl = kl_divergence(least(a, b)["distribution"], greatest(a, b)["distribution"])
    pairwise_kl = (
        sample.agg(collect_list(struct(SERIES_ID, "distribution")).alias("sample"))
        .select("sample", explode("sample").alias("b"))
        .select(explode("sample").alias("a"), b)
        .select(
            a[SERIES_ID].alias("series_a"),
            b[SERIES_ID].alias("series_b"),
            kl.alias("kl"),
        )
    )
    max_kl = F.max("kl").over(Window.partitionBy("series_b"))
    return pairwise_kl.withColumn(
        "kl_scaled", coalesce(try_divide("kl", max_kl), lit(0.0))
    )


def kl_top_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    crop: str = WINTER_WHEAT,
    pest: str = BLOTCH_COLUMN,
    bins: int = 20,
    n_pairs: int = 10,
) -> DataFrame:
    """Return the exact top ``n_pairs`` of all series pairs by KL divergence of their severities.

    These pairs show the extremes that a single model for all fields would have to cover.
    """
    distribution_df = distributions(
        load_panel(spark, data_dir, crop), target_column(crop, pest), bins
    )
    pairs = most_divergent_pairs(materialize(distribution_df), n_pairs, decimals=6)
    rows = [
        (rank, p.series_a, p.series_b, p.kl) for rank, p in enumerate(pairs, start=1)
    ]
    return create_small_dataframe(
        spark, rows, "place int, series_a bigint, series_b bigint, kl double"
    )


def kl_mean_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    crop: str = WINTER_WHEAT,
    pest: str = BLOTCH_COLUMN,
    bins: int = 50,
    n_groups: int = 4,
) -> DataFrame:
    """Score each series by its mean KL divergence from all others and assign it to a band.

    Bands are equal-width bins from 0 to the maximum pairwise divergence.
    """
    distribution_df = distributions(
        load_panel(spark, data_dir, crop), target_column(crop, pest), bins
    )
    return divergence_bands(materialize(distribution_df), n_groups)
