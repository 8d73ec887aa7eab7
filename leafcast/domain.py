"""Domain constants and types for crops, pests, weather measures and study periods."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from itertools import chain

WINTER_WHEAT = "Höstvete"
SPRING_BARLEY = "Vårkorn"
TRITICALE = "Rågvete"

# Pests monitored per crop, using the grading service's spelling. The service also lists the
# field's rain gauge (Nederbörd) as a pest.
CROP_PESTS = {
    WINTER_WHEAT: (
        "Bladfläcksvampar",
        "Brunrost",
        "Svartpricksjuka",
        "Gulrost",
        "Mjöldagg",
        "Vetets bladfläcksjuka",
        "Gräsbladlus",
        "Sädesbladlus",
        "Havrebladlus",
        "Nederbörd",
    ),
    SPRING_BARLEY: (
        "Sköldfläcksjuka",
        "Kornets bladfläcksjuka",
        "Mjöldagg",
        "Havrebladlus",
        "Sädesbladlus",
        "Kornrost",
        "Gräsbladlus",
    ),
    TRITICALE: (
        "Brunrost",
        "Gulrost",
        "Sköldfläcksjuka",
        "Mjöldagg",
        "Bladfläcksvampar",
    ),
}

# Septoria leaf blotch, the target disease of most studies, and its panel column.
BLOTCH = "Svartpricksjuka"
BLOTCH_COLUMN = "svartpricksjuka"

# Measurement methods whose values can be modelled: infected leaves, rain, insects per stem.
LEAF_METHOD = "% ang blad 1–3"
MODELLED_METHODS = (LEAF_METHOD, "mm", "antal/strå")

# Wheat diseases for which varieties have a sensitivity rating.
RATED_PESTS = (
    "Brunrost",
    "Gulrost",
    "Mjöldagg",
    "Svartpricksjuka",
    "Vetets bladfläcksjuka",
)

# The weather service's parameter keys.
WEATHER_PARAMETERS = {
    "temp": "2",
    "wind": "4",
    "rain": "5",
    "humidity": "6",
    "pressure": "9",
    "sun": "10",
    "longwave": "24",
    "dew": "39",
}
WEATHER_AGGREGATES = ("min", "max", "mean", "sum")

# Trailing-week weather aggregates stored with each visit in the panel.
WEATHER_COLUMNS = (
    "temp_min",
    "temp_max",
    "rain_sum",
    "rain_max",
    "sun_sum",
    "dew_mean",
    "dew_max",
    "humidity_mean",
    "longwave_mean",
)

# The country's bounding box, in WGS84 degrees.
LATITUDES = (55.0, 70.0)
LONGITUDES = (10.0, 25.0)

# ISO week ranges for the first and last visit of a normal season.
SEASON_START_WEEKS = (15, 19)
SEASON_END_WEEKS = (26, 29)

# Severity threshold, in percent, above which a value counts as a peak.
PEAK_SEVERITY = 30.0

STUDY_START = "2016-01-01"
STUDY_END = "2024-01-01"
EXPORT_START = "2020-01-07"
HELD_OUT_YEAR = 2022

# Quantiles of a forecast's uncertainty band, keyed by percentile.
BAND_LEVELS = {40: 0.4, 50: 0.5, 90: 0.9}

# Class labels for whether severity has increased since the previous visit.
TREND_CLASSES = ("rise", "no_rise")

# Number of series sampled for detailed analysis.
SAMPLE_SERIES = 278

SEED = 42

# A series is one field in one season. A visit is one series on one day. A site is a grid position.
SERIES_ID = "series_id"
VISIT_DATE = "graderingsdatum"
VISIT_KEY = (SERIES_ID, VISIT_DATE)
SITE_KEY = ("northing", "easting")
GRADING_SORT_KEY = (SERIES_ID, "visit_pos", "grading_pos")


def plain_name(name: str) -> str:
    """Convert a crop or pest name to ASCII snake_case for use as a column or directory name."""
    ascii_name = unicodedata.normalize("NFKD", name).encode("ascii", "ignore").decode()
    return re.sub(r"[^a-z0-9]+", "_", ascii_name.lower())


def _canonical_name(name: str, known_names: Iterable[str]) -> str:
    return next(
        (known for known in known_names if plain_name(known) == plain_name(name)), name
    )


def normalize_crop_name(crop: str) -> str:
    """Return the canonical crop name, ignoring case and accents. Unknown names pass through."""
    return _canonical_name(crop, CROP_PESTS)


def normalize_pest_name(pest: str) -> str:
    """Return the canonical pest name, ignoring case and accents. Unknown names pass through."""
    return _canonical_name(pest, chain.from_iterable(CROP_PESTS.values()))


def crop_pests(crop: str) -> tuple[str, ...]:
    """Return the pests monitored for a crop."""
    if normalize_crop_name(crop) not in CROP_PESTS:
        raise ValueError(
            f"no pests are listed for {crop!r}; choose from {list(CROP_PESTS)}"
        )
    return CROP_PESTS[normalize_crop_name(crop)]


def pest_columns(crop: str) -> list[str]:
    """Return the panel column names for a crop's pests."""
    return [plain_name(pest) for pest in crop_pests(crop)]


PEST_COLUMNS = tuple(
    dict.fromkeys(pest for crop in CROP_PESTS for pest in pest_columns(crop))
)


@dataclass(frozen=True)
class Period:
    """A time interval that starts and ends at midnight UTC."""

    start: date
    end: date

    @classmethod
    def between(cls, start: date | str, end: date | str) -> Period:
        """Create a period from two dates or ISO date strings."""
        period = cls(date.fromisoformat(str(start)), date.fromisoformat(str(end)))
        if period.end < period.start:
            raise ValueError(f"the period ends ({end}) before it starts ({start})")
        return period


@dataclass(frozen=True)
class Measure:
    """A weather parameter together with the aggregate that summarises it over time."""

    name: str
    param_key: str
    aggregate: str

    @classmethod
    def named(cls, name: str) -> Measure:
        """Parse a measure from a name such as ``rain_sum`` or ``wind_max``."""
        parameter, _, aggregate = name.rpartition("_")
        if parameter not in WEATHER_PARAMETERS or aggregate not in WEATHER_AGGREGATES:
            raise ValueError(
                f"{name!r} is not one of {list(WEATHER_PARAMETERS)} followed by '_' and one of "
                f"{list(WEATHER_AGGREGATES)}"
            )
        return cls(name, WEATHER_PARAMETERS[parameter], aggregate)
