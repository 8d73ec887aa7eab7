"""Merge and deduplicate overlapping or revised downloads into one series per field season."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from leafcast.domain import (
    CROP_PESTS,
    VISIT_DATE,
    MODELLED_METHODS,
    PEST_COLUMNS,
    SERIES_ID,
    SITE_KEY,
    VISIT_KEY,
    normalize_pest_name,
)
from leafcast.functions.aggregates import first_non_null
from leafcast.functions.parsing import equals_ignore_case
from leafcast.operators.frames import top_n_per_group
from leafcast.operators.sites import filter_in_country

# The service provides no field season ID, so these columns form its natural key.
FIELD_SEASON_KEY = ("groda", *SITE_KEY, "skordear", "sortnamn")
ATTRIBUTES = ("lan", "delomrade", "jordart", "forfrukt", "ekologisk", "plojt")

_FETCH_KEY = ("fetched_at", "response_id")
_VISIT_GROUP_KEY = (*VISIT_KEY, *FIELD_SEASON_KEY, "lat", "lon")


def select_modelled_gradings(gradings: DataFrame) -> DataFrame:
    """Keep dated, in-country gradings of known crops' pests and add a deterministic ``series_id``."""
    raw_crop = col("groda")
    pest = col("skadegorare")
    crop_matches = [
        when(equals_ignore_case(raw_crop, crop) & pest.isin(*pests), crop)
        for crop, pests in CROP_PESTS.items()
    ]
    modelled_df = gradings.filter(col("matmetod").isin(*MODELLED_METHODS))
    valid_df = modelled_df.withColumn("groda", coalesce(*crop_matches)).dropna(
        subset=["groda", VISIT_DATE]
    )
    return filter_in_country(valid_df).withColumn(
        SERIES_ID, xxhash64(to_json(struct(*FIELD_SEASON_KEY)))
    )


def get_latest_visits(gradings: DataFrame) -> DataFrame:
    """Return one row per series and date, taking each pest from the latest response that has it.

    Each of the crop's pests gets its first non-null value in that response, defaulting to 0; other
    pests are null. ``stage`` is the mean of the per-pest mean stages. Each of the ``ATTRIBUTES``
    gets the latest non-null value among the gradings retained for the series.
    """

    def latest_attribute(name: str) -> Column:
        versioned_value = struct(*_FETCH_KEY, -col("record_pos"), name)
        return F.max(when(col(name).isNotNull(), versioned_value)).alias(name)

    def pest_value(column: str) -> Column:
        crops = [
            crop
            for crop, pests in CROP_PESTS.items()
            if normalize_pest_name(column) in pests
        ]
        value = F.max(
            when(col("skadegorare") == normalize_pest_name(column), col("varde"))
        )
        return when(col("groda").isin(crops), coalesce(value, lit(0.0))).alias(column)

    position = struct("record_pos", "visit_pos", "grading_pos")
    # Repartition the narrow grading rows by visit so all three groupings below share one shuffle.
    partitioned_df = gradings.repartition(*VISIT_KEY)
    responses_df = partitioned_df.groupBy(
        *_VISIT_GROUP_KEY, "skadegorare", *_FETCH_KEY
    ).agg(
        avg("stage").alias("stage"),
        first_non_null(col("varde"), position).alias("varde"),
        *map(latest_attribute, ATTRIBUTES),
    )
    latest_df = top_n_per_group(
        responses_df, [*VISIT_KEY, "skadegorare"], list(map(desc, _FETCH_KEY)), 1
    )
    visits = latest_df.groupBy(*_VISIT_GROUP_KEY).agg(
        avg("stage").alias("stage"),
        *map(pest_value, PEST_COLUMNS),
        *[F.max(name).alias(name) for name in ATTRIBUTES],
    )
    series_window = Window.partitionBy(SERIES_ID)
    return visits.withColumns(
        {name: F.max(name).over(series_window)[name] for name in ATTRIBUTES}
    )
