"""Jobs for field locations and the grading history at and around each site."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    when,
    xxhash64,
    year,
)

from leafcast.domain import (
    BLOTCH,
    VISIT_DATE,
    GRADING_SORT_KEY,
    SERIES_ID,
    SITE_KEY,
    VISIT_KEY,
    WINTER_WHEAT,
)
from leafcast.functions.aggregates import first_non_null, row_mean
from leafcast.operators.frames import broadcast_if_small
from leafcast.operators.geodesy import to_utm, utm_zone
from leafcast.operators.gradings import (
    get_dated_gradings,
    explode_gradings,
    list_position,
    filter_by_crop,
)
from leafcast.operators.neighbours import with_recent_neighbours
from leafcast.operators.sites import (
    filter_numeric_coordinates,
    filter_in_country,
    with_location,
    with_lon_lat,
)
from leafcast.operators.timeseries import (
    MAX_GAP_DAYS,
    SMOOTHING_WINDOWS,
    nullify_after_gaps,
    with_moving_averages,
    resample,
    window_length,
)
from leafcast.runtime import materialize
from leafcast.sources.tables import load_table

# 2^14 registers give the HyperLogLog site counts a standard error of about 0.8 percent.
_SKETCH_BITS = 14


def _load_site_gradings(
    spark: SparkSession, data_dir: str, crop: str, pest: str
) -> DataFrame:
    seasons = filter_numeric_coordinates(
        filter_by_crop(load_table(spark, data_dir, "field_seasons"), crop)
    )
    return get_dated_gradings(seasons, pest).select(
        *GRADING_SORT_KEY, *SITE_KEY, VISIT_DATE, "stage", "varde"
    )


def field_positions_wgs84(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each series' grid coordinates and return its WGS84 position if they are 'ok'.

    Invalid coordinates are flagged as 'missing', 'unreadable' or 'outside' the country, not repaired.
    """
    validation_status = (
        when(col("latitud").isNull() | col("longitud").isNull(), "missing")
        .when(col("northing").isNull() | col("easting").isNull(), "unreadable")
        .when(col("located"), "ok")
        .otherwise("outside")
    )
    lat_lon_columns = [
        when(col("located"), col(name)).alias(name) for name in ("lat", "lon")
    ]
    seasons = with_location(load_table(spark, data_dir, "field_seasons"))
    return seasons.select(
        SERIES_ID, validation_status.alias("verdict"), *lat_lon_columns
    )


def panel_utm_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each series to the UTM zone at the midpoint of its crop's longitude range.

    A single zone per crop allows Euclidean distances, in metres, between its fields.
    """
    lon, lat = col("lon"), col("lat")
    series = load_table(spark, data_dir, "crop_panel").select(
        SERIES_ID, "groda", "geometry_wkt"
    )
    in_northern_zone = (lon >= -180) & (lon < 180) & lat.between(0, 84)
    northern_series = materialize(
        with_lon_lat(series.distinct()).filter(in_northern_zone)
    )
    zones = northern_series.groupBy("groda").agg(
        utm_zone((F.min(lon) + F.max(lon)) / 2).alias("utm_zone")
    )
    series_with_zone = northern_series.join(broadcast_if_small(zones), "groda")
    projected = to_utm(series_with_zone, lon, lat, col("utm_zone"))
    return projected.select(
        SERIES_ID, "groda", "lon", "lat", "utm_zone", "easting", "northing"
    )


def site_history_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    northing: float = 6_193_400,
    easting: float = 402_900,
) -> DataFrame:
    """Return all gradings at the given national grid coordinates.

    The match is exact, with no search radius, and numeric, so string formatting does not matter.
    """
    seasons = filter_numeric_coordinates(load_table(spark, data_dir, "field_seasons"))
    site_seasons = seasons.filter(
        (col("northing") == northing) & (col("easting") == easting)
    )
    return explode_gradings(site_seasons).select(
        *GRADING_SORT_KEY, "groda", VISIT_DATE, "skadegorare", "varde"
    )


def busiest_site_history(
    spark: SparkSession, data_dir: str, *, crop: str = WINTER_WHEAT, pest: str = BLOTCH
) -> DataFrame:
    """Return all gradings of a crop and pest at the site with the most such gradings.

    That site has the longest history to analyse. Ties go to the smaller northing, then easting.
    """
    gradings = _load_site_gradings(spark, data_dir, crop, pest)
    counts = gradings.groupBy(*SITE_KEY).agg(count("*").alias("n_at_site"))
    top_site = counts.orderBy(desc("n_at_site"), *SITE_KEY).limit(1)
    return gradings.join(broadcast(top_site), list(SITE_KEY)).select(
        *gradings.columns, "n_at_site"
    )


def site_period_means(
    spark: SparkSession,
    data_dir: str,
    *,
    pest: str = BLOTCH,
    grains: Sequence[str] = ("week", "month", "year"),
) -> DataFrame:
    """Compute a pest's mean value and stage per site by week, month and year, across all crops.

    Series at the same site are aggregated together, so a site can be tracked across seasons.
    """
    gradings = get_dated_gradings(
        filter_numeric_coordinates(load_table(spark, data_dir, "field_seasons")), pest
    )
    aggregates = {
        "varde": ("varde", "mean"),
        "stage": ("stage", "mean"),
        "groda": ("groda", "first"),
        "sortnamn": ("sortnamn", "first"),
    }
    return resample(gradings, SITE_KEY, grains, aggregates).withColumnRenamed(
        "n_rows", "n_gradings"
    )


def site_gap_breaks(
    spark: SparkSession,
    data_dir: str,
    *,
    crop: str = WINTER_WHEAT,
    pest: str = BLOTCH,
    longest_gap: int = MAX_GAP_DAYS,
) -> DataFrame:
    """Return each site's history, with the first value and stage after a long gap set to null.

    The nulls stop a line chart from connecting the end of one season to the start of the next.
    """
    gradings = _load_site_gradings(spark, data_dir, crop, pest)
    with_breaks = nullify_after_gaps(
        gradings, SITE_KEY, ["varde", "stage"], longest_gap
    )
    return with_breaks.select(
        *GRADING_SORT_KEY, *SITE_KEY, VISIT_DATE, "gap_days", "varde", "stage"
    )


def site_moving_averages(
    spark: SparkSession, data_dir: str, *, crop: str = WINTER_WHEAT, pest: str = BLOTCH
) -> DataFrame:
    """Compute moving averages per site at three smoothing levels; longer histories get wider windows."""
    average_specs = {
        f"smooth_{name}": ("varde", window_length(name)) for name in SMOOTHING_WINDOWS
    }
    gradings = _load_site_gradings(spark, data_dir, crop, pest).drop("stage")
    smoothed = with_moving_averages(
        gradings, SITE_KEY, [VISIT_DATE, *GRADING_SORT_KEY], average_specs
    )
    n_at_site = col("group_size").alias("n_at_site")
    return smoothed.select(
        *GRADING_SORT_KEY, VISIT_DATE, n_at_site, "varde", *average_specs
    )


def neighbour_severity(
    spark: SparkSession,
    data_dir: str,
    *,
    crop: str = WINTER_WHEAT,
    pest: str = BLOTCH,
    n_neighbours: int = 3,
    days_back: int = 7,
) -> DataFrame:
    """Compute the surrounding disease pressure for each field and date.

    Aggregates severity over the nearest observations of other fields in the last ``days_back`` days.
    """
    seasons = filter_in_country(
        filter_by_crop(load_table(spark, data_dir, "field_seasons"), crop)
    )
    observations = materialize(
        get_dated_gradings(seasons, pest)
        .groupBy(*VISIT_KEY, *SITE_KEY)
        .agg(first_non_null(col("varde"), list_position()).alias("varde"))
    )
    values = col("neighbours.varde")
    return with_recent_neighbours(
        observations, "varde", n_neighbours, days_back
    ).select(
        *VISIT_KEY,
        "varde",
        coalesce(array_size(values), lit(0)).alias("n_neighbours"),
        row_mean([get(values, index) for index in range(n_neighbours)]).alias(
            "nearby_mean"
        ),
        array_min(values).alias("nearby_min"),
        array_max(values).alias("nearby_max"),
        array_max("neighbours.distance").alias("farthest_m"),
    )


def approx_distinct_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct graded and affected sites per pest and year with HyperLogLog.

    A site is affected if any of its values is above 0. The ratio measures the pest's prevalence.
    """

    def estimate_distinct_count(column: Column) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(column, _SKETCH_BITS))

    site = col("site")
    seasons = filter_numeric_coordinates(load_table(spark, data_dir, "field_seasons"))
    return (
        get_dated_gradings(seasons.withColumn("site", xxhash64(*SITE_KEY)))
        .dropna(subset="skadegorare")
        .groupBy("skadegorare", year(VISIT_DATE).alias("grading_year"))
        .agg(
            count("*").alias("n_gradings"),
            estimate_distinct_count(site).alias("sites_graded"),
            estimate_distinct_count(when(col("varde") > 0, site)).alias("sites_struck"),
        )
    )
