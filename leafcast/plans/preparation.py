"""Jobs that build features, scaled datasets, folds and samples from the panel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, expr, lit, when

from leafcast.domain import (
    BLOTCH_COLUMN,
    VISIT_DATE,
    HELD_OUT_YEAR,
    PEST_COLUMNS,
    SAMPLE_SERIES,
    SEED,
    SERIES_ID,
    VISIT_KEY,
    WEATHER_COLUMNS,
    WINTER_WHEAT,
)
from leafcast.operators.features import (
    build_category_vocabulary,
    feature_names,
    build_forecast_samples,
    one_hot,
    target_column,
    with_lags,
    with_season_weather,
)
from leafcast.operators.frames import broadcast_if_small, top_n_per_group
from leafcast.operators.ordering import with_row_numbers
from leafcast.operators.scaling import RangeScaler
from leafcast.operators.splits import (
    SERIES_FOLDS,
    TEST_FRACTION,
    seeded_hash,
    fraction_to_count,
    with_random_row_numbers,
    with_series_holdout,
    with_series_folds,
)
from leafcast.runtime import materialize
from leafcast.sources.output import Output
from leafcast.sources.tables import load_panel, load_table


def _load_crop_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "crop_panel").select(*VISIT_KEY, "groda")


def training_set_prepare(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    crop: str = WINTER_WHEAT,
    pest: str = BLOTCH_COLUMN,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Min-max scale the complete samples for one crop and target pest, and split them by series.

    Writes the ``train`` and ``test`` sets, plus ``ranges.json`` with each column's minimum and
    maximum for inverse-transforming forecasts.
    """
    samples = materialize(
        build_forecast_samples(load_table(spark, data_dir, "crop_panel"), crop, pest)
    )
    scaler = RangeScaler.fit(samples, [*feature_names(crop), "target"])
    scaled = scaler.transform(samples.withColumn("target_raw", col("target")))
    prepared = materialize(with_series_holdout(scaled, test_share, seed))
    output = Output(spark, output_dir)
    output.table("train", prepared.filter(~col("is_test")).drop("is_test"))
    output.table("test", prepared.filter("is_test").drop("is_test"))
    output.report("ranges", scaler.ranges)
    return prepared


def panel_history_features(
    spark: SparkSession, data_dir: str, *, lags: int = 1, also_lag: Sequence[str] = ()
) -> DataFrame:
    """Build lagged pest and season-to-date weather features for every visit of every crop.

    ``lags`` is the number of visits to look back, and ``also_lag`` lists additional columns to lag.
    """
    panel = load_table(spark, data_dir, "crop_panel")
    history = with_season_weather(with_lags(panel, [*PEST_COLUMNS, *also_lag], lags))
    return history.drop(*[name for name in panel.columns if name not in VISIT_KEY])


def panel_one_hot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    columns: Sequence[str] = ("sortnamn", "jordart", "forfrukt"),
) -> DataFrame:
    """One-hot encode variety, soil and previous crop, since models require numeric input.

    The ``indicator_names`` table lists the indicators in order. Every category gets an indicator
    regardless of frequency, and a null leaves all of its column's indicators unset.
    """
    panel = load_table(spark, data_dir, "crop_panel").select(*VISIT_KEY, *columns)
    sorted_vocabulary = build_category_vocabulary(panel, columns).orderBy("position")
    vocabulary = Output(spark, output_dir).table("indicator_names", sorted_vocabulary)
    return one_hot(panel, columns, vocabulary).drop(*columns)


def year_holdout_scaling(
    spark: SparkSession,
    data_dir: str,
    *,
    crop: str = WINTER_WHEAT,
    pest: str = BLOTCH_COLUMN,
    year: int = HELD_OUT_YEAR,
) -> DataFrame:
    """Hold out a calendar year and min-max scale weather and target, fitting on the other years.

    Held-out values may therefore fall outside [0, 1]. ``target_restored`` is the
    inverse-transformed target.
    """
    target = col(target_column(crop, pest)).alias("target")
    is_test = (F.year(VISIT_DATE) == year).alias("is_test")
    panel = load_panel(spark, data_dir, crop).select(
        *VISIT_KEY, is_test, *WEATHER_COLUMNS, target
    )
    scaler = RangeScaler.fit(
        panel.filter(~col("is_test")), [*WEATHER_COLUMNS, "target"]
    )
    return scaler.transform(panel).select(
        *VISIT_KEY,
        "is_test",
        panel.agg(avg(col("is_test").cast("double"))).scalar().alias("test_share"),
        *WEATHER_COLUMNS,
        "target",
        scaler.restore("target", col("target")).alias("target_restored"),
    )


def grouped_kfold(
    spark: SparkSession, data_dir: str, *, folds: int = SERIES_FOLDS, seed: int = SEED
) -> DataFrame:
    """Assign each crop's series to equal-sized folds so that no field is in both train and test."""
    fold_assignments = with_series_folds(
        _load_crop_visits(spark, data_dir), ["groda"], folds, seed
    )
    return fold_assignments.select(*VISIT_KEY, "groda", "fold_size", "fold_no")


def random_row_split(
    spark: SparkSession,
    data_dir: str,
    *,
    share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Randomly assign an exact fraction of each crop's rows, rounded up, to the validation set.

    A series may appear in both splits. Use ``grouped_kfold`` to evaluate on unseen fields.
    """
    n_validation = fraction_to_count(col("group_size"), share, round_up=True)
    return with_random_row_numbers(
        _load_crop_visits(spark, data_dir), VISIT_KEY, ["groda"], seed
    ).select(
        *VISIT_KEY,
        "groda",
        n_validation.alias("n_validation"),
        (col("row_no") < n_validation).alias("is_validation"),
    )


def tail_validation_split(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_size: int = 32,
    share: float = TEST_FRACTION,
) -> DataFrame:
    """Split each crop's rows chronologically, using the last ``share`` of them for validation.

    Rows in a trailing partial batch are marked as dropped before splitting. As in production, no
    training row is later than a validation row.
    """
    row_no = col("row_no")
    group_size = col("group_size")
    n_batched_rows = group_size - group_size % batch_size
    split_name = (
        when(row_no >= n_batched_rows, "dropped")
        .when(
            row_no >= n_batched_rows - fraction_to_count(n_batched_rows, share),
            "validation",
        )
        .otherwise("train")
    )
    numbered = with_row_numbers(
        _load_crop_visits(spark, data_dir), ["groda"], [VISIT_DATE, SERIES_ID]
    )
    return numbered.select(*VISIT_KEY, "groda", row_no, split_name.alias("split_name"))


def series_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    size: int = SAMPLE_SERIES,
    seed: int = SEED,
) -> DataFrame:
    """Sample ``size`` series per crop and write all of their rows to ``sampled_panel``.

    Returns every series with a ``sampled`` flag.
    """
    panel = load_table(spark, data_dir, "crop_panel")
    series = panel.groupBy(SERIES_ID, "groda").agg(count("*").alias("n_rows"))
    sampled_series = top_n_per_group(
        series, ["groda"], [seeded_hash([SERIES_ID], seed), SERIES_ID], size
    )
    sample_flags = broadcast_if_small(
        sampled_series.select(SERIES_ID, lit(True).alias("sampled"))
    )
    Output(spark, output_dir).table(
        "sampled_panel", panel.join(sample_flags, SERIES_ID, "left_semi")
    )
    return series.join(sample_flags, SERIES_ID, "left").fillna({"sampled": False})


def matched_random_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    crop: str = WINTER_WHEAT,
    group: str = "ekologisk",
    seed: int = SEED,
) -> DataFrame:
    """Flag a random control sample with the same row count as the study group.

    ``group`` is a SQL predicate on the panel; the default selects organic fields.
    """
    in_group = coalesce(expr(group), lit(False)).alias("in_group")
    visits = load_panel(spark, data_dir, crop).select(*VISIT_KEY, in_group)
    group_size = visits.agg(count_if("in_group")).scalar()
    numbered = with_random_row_numbers(visits, VISIT_KEY, seed=seed).withColumn(
        "group_size", group_size
    )
    in_control = (col("row_no") < col("group_size")).alias("in_control")
    return numbered.select(*VISIT_KEY, "in_group", "group_size", in_control)
