"""Look up recent observations from neighbouring fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from leafcast.domain import VISIT_DATE, SERIES_ID, SITE_KEY
from leafcast.operators.frames import top_n_per_group, skew_safe_join
from leafcast.operators.nearest import CELL_SIZE, SEEN_ON, find_nearest_points
from leafcast.runtime import materialize


def with_recent_neighbours(
    observations: DataFrame,
    value_col: str,
    k: int,
    days_back: int,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Add ``neighbours``: the ``k`` nearest observations of other series in the lookback window.

    Expects one observation per series and day. Neighbours are structs of ``distance``,
    ``seen_on``, ``series_id`` and the value, in that order; the array is null or empty if there
    are none.

    The search runs once per site and day, so its cost does not grow with the number of series at
    a site. It fetches enough extra neighbours for each series to exclude its own observations.
    """
    query_key = [VISIT_DATE, *SITE_KEY]
    # Only the first k + 1 series per site and day can be selected as neighbours.
    projected = observations.select(*query_key, SERIES_ID, value_col)
    candidates = materialize(top_n_per_group(projected, query_key, [SERIES_ID], k + 1))
    points = candidates.withColumnRenamed(VISIT_DATE, SEEN_ON)
    queries = candidates.select(*query_key).distinct()
    search_k = k + days_back + 1
    matches = find_nearest_points(
        queries, points, [], search_k, cell_size=cell_size, days_back=days_back
    )
    other_series = F.filter("nearest", lambda hit: hit[SERIES_ID] != col(SERIES_ID))
    return skew_safe_join(observations, matches, query_key).select(
        *observations.columns, F.slice(other_series, 1, k).alias("neighbours")
    )
