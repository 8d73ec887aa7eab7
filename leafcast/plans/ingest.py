"""Jobs that ingest raw source data into stored tables.

Each run commits its tables atomically, so an interrupted run leaves no partial writes. Rerunning
with the same output directory loads only new data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_xor,
    broadcast,
    col,
    count,
    count_if,
    desc,
    lit,
    struct,
    to_date,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from leafcast.domain import VISIT_DATE
from leafcast.functions.aggregates import flatten_arrays, array_length
from leafcast.functions.dates import from_epoch_millis, month_number
from leafcast.functions.parsing import to_partition_name, to_day
from leafcast.operators.frames import broadcast_if_small, top_n_per_group
from leafcast.operators.weather import READING_KEY, STATION_KEY, get_latest_readings
from leafcast.runtime import materialize, repartition_scan
from leafcast.sources.archives import (
    parse_archive_lines,
    read_archive_files,
    get_rejected_archive_text,
)
from leafcast.sources.catalog import (
    read_code_lists,
    read_parameter_catalog,
    read_station_lists,
)
from leafcast.sources.output import Output
from leafcast.sources.responses import (
    QUARANTINE,
    parse_responses,
    read_response_files,
    get_rejected_responses,
    explode_response_gradings,
)
from leafcast.sources.store import StoredTable, TableStore
from leafcast.sources.tables import load_table

GRADING_STORE = "grading_store"
ARCHIVE_STORE = "archive_store"
READING_STORE = "reading_store"

# A task needs about 150 MB of memory to sort this many readings twice.
READINGS_PER_TASK = 500_000

_GRADING_SCHEMA = """response_id bigint, record_pos int, visit_pos int, grading_pos int, groda string,
    sortnamn string, skordear int, northing double, easting double, graderingsdatum date,
    stage double, skadegorare string, matmetod string, varde double"""

LOADED_RESPONSES = StoredTable("loaded_responses", "response_id bigint, verdict string")
LOADED_GRADINGS = StoredTable(
    "gradings",
    f"""{_GRADING_SCHEMA}, fetched_at timestamp_ntz, graderingstyp string, latitud string, longitud string,
    lan string, delomrade string, jordart string, forfrukt string, forforfrukt string,
    ekologisk boolean, plojt string, sadatum string, broddbehandling string,
    utplaceringsdatumfalla string""",
    lambda: to_partition_name(col("groda")),
)

LOADED_FILES = StoredTable(
    "loaded_files",
    "station_id bigint, param_key string, fetched_at timestamp_ntz",
    key=STATION_KEY,
)
FILE_READINGS = StoredTable(
    "file_readings",
    """station_id bigint, param_key string, line_no int, parameter_title string,
    observed_at timestamp_ntz, reading double, quality string""",
    lambda: to_partition_name(col("param_key")),
)
QUARANTINED_TEXT = StoredTable(
    "quarantined_text",
    "station_id bigint, param_key string, line_no int, text string, reason string",
)

# ``stored_at`` and ``stored_reading`` preserve the stored value in case a file value overwrites it.
CURRENT_READINGS = StoredTable(
    "current_readings",
    """station_id bigint, param_key string, observed_at timestamp_ntz, from_file boolean,
    loaded_at timestamp_ntz, reading double, quality string, stored_at timestamp_ntz,
    stored_reading double""",
    lambda: month_number(col("observed_at")),
    order=READING_KEY,
    dealt=True,
)
# Row count and checksum of each load date's readings at merge time, used for change detection.
APPLIED_LOADS = StoredTable(
    "applied_loads", "load_day date, n_rows bigint, checksum bigint"
)


def grading_response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each raw grading service response and count the contents of accepted responses.

    Run this before ingestion to identify the requests that need to be retried.
    """
    parsed = parse_responses(
        repartition_scan(load_table(spark, data_dir, "grading_responses"))
    )
    visits = col("visits")
    arrays_to_count = {
        "n_records": col("records"),
        "n_visits": visits,
        "n_gradings": flatten_arrays(visits["graderingList"]),
        "n_undated": F.filter(
            visits[VISIT_DATE], lambda date_str: to_day(date_str).isNull()
        ),
    }
    is_accepted = col("records").isNotNull()
    all_visits = flatten_arrays(col("records.graderingstillfalleList"))
    return parsed.withColumn("visits", all_visits).select(
        "response_id",
        "verdict",
        *[
            when(is_accepted, array_length(items)).alias(name)
            for name, items in arrays_to_count.items()
        ],
    )


def grading_response_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_dir: str | None = None,
) -> DataFrame:
    """Ingest grading service responses into a flat gradings table, partitioned by crop.

    Refused and malformed responses are quarantined with a rejection reason. If ``files_dir`` is
    set, responses are read from its JSON files. Returns the full gradings table, excluding the
    additional record attributes stored with each grading.
    """
    store = TableStore(spark, Output(spark, output_dir).path(GRADING_STORE))
    if files_dir:
        responses = read_response_files(spark, files_dir)
    else:
        responses = load_table(spark, data_dir, "grading_responses")
    new_responses = store.without_stored(
        repartition_scan(responses), LOADED_RESPONSES, ["response_id"]
    )
    parsed = materialize(parse_responses(new_responses))
    with store.change():
        store.append(LOADED_GRADINGS, explode_response_gradings(parsed))
        store.append(QUARANTINE, get_rejected_responses(parsed))
        store.append(LOADED_RESPONSES, parsed)
    return store.read(LOADED_GRADINGS).select(StructType.fromDDL(_GRADING_SCHEMA).names)


def _filter_new_or_updated_files(store: TableStore, archives: DataFrame) -> DataFrame:
    """Return the files that are not yet loaded or were fetched later than the loaded version."""
    loaded_files = store.read(LOADED_FILES).select(
        *STATION_KEY, struct("fetched_at").alias("loaded")
    )
    is_newer = col("loaded").isNull() | (struct("fetched_at") > col("loaded"))
    return (
        repartition_scan(archives)
        .join(loaded_files, list(STATION_KEY), "left")
        .filter(is_newer)
    )


def _parse_and_quarantine_lines(store: TableStore, files: DataFrame) -> DataFrame:
    """Return lines with a valid timestamp, quarantine the rest and mark the files as loaded.

    ``files`` must be the output of ``_filter_new_or_updated_files``.
    """
    rejected_text = when(col("observed_at").isNull(), col("line"))
    lines = materialize(parse_archive_lines(files).withColumn("line", rejected_text))
    store.withdraw(QUARANTINED_TEXT, files.dropna(subset="loaded").select(*STATION_KEY))
    store.append(QUARANTINED_TEXT, get_rejected_archive_text(files, lines))
    store.append(LOADED_FILES, files)
    return lines.dropna(subset="observed_at")


def station_archive_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_dir: str | None = None,
) -> DataFrame:
    """Ingest cached station files into a typed readings table, partitioned by parameter.

    Files without a header and lines without a valid timestamp are quarantined. A newer fetch of a
    file replaces all rows from the previous one. If ``files_dir`` is set, its ``PARAM-STATION.csv``
    files are used as input. Returns the full readings table.
    """
    store = TableStore(spark, Output(spark, output_dir).path(ARCHIVE_STORE))
    if files_dir:
        archives = read_archive_files(spark, files_dir)
    else:
        archives = load_table(spark, data_dir, "station_archives")
    files = _filter_new_or_updated_files(store, archives)
    with store.change():
        store.withdraw(
            FILE_READINGS, files.dropna(subset="loaded").select(*STATION_KEY)
        )
        store.append(FILE_READINGS, _parse_and_quarantine_lines(store, files))
    return store.read(FILE_READINGS)


def _repartition_by_time_range(readings: DataFrame) -> DataFrame:
    """Range-partition readings so that grouping by key and writing by month share one shuffle.

    The partition count scales with the row count so that sorts do not spill to disk.
    """
    num_partitions = -(-readings.count() // READINGS_PER_TASK)
    if num_partitions > int(
        readings.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ):
        return readings.repartitionByRange(num_partitions, "observed_at", *STATION_KEY)
    return readings.repartitionByRange("observed_at", *STATION_KEY)


def _merge_readings(current: DataFrame, arriving: DataFrame) -> DataFrame:
    """Merge readings by key, preferring file rows, then the latest load, then the highest reading.

    The merge is idempotent because it uses only max aggregations.
    """
    value_agg = F.max(struct("from_file", "loaded_at", "reading", "quality")).alias(
        "value"
    )
    stored_agg = F.max(struct("stored_at", "stored_reading")).alias("stored")
    combined = _repartition_by_time_range(
        current.unionByName(arriving.select(current.columns))
    )
    return (
        combined.groupBy(*READING_KEY)
        .agg(value_agg, stored_agg)
        .select(*READING_KEY, "value.*", "stored.*")
    )


def _deduplicate_stored_readings(readings: DataFrame) -> DataFrame:
    """Return the most recently loaded reading for each reading key."""
    stored_columns = {"stored_at": col("loaded_at"), "stored_reading": col("reading")}
    latest = get_latest_readings(_repartition_by_time_range(readings))
    return latest.withColumns({"from_file": lit(False), **stored_columns})


def _merge_new_loads(store: TableStore, readings: DataFrame) -> None:
    """Upsert the readings of each load date that is new or has changed since it was last merged."""
    load_day = to_date("loaded_at")
    loads = readings.groupBy(load_day.alias("load_day")).agg(
        count("*").alias("n_rows"),
        bit_xor(xxhash64(*readings.columns)).alias("checksum"),
    )
    new_loads = materialize(store.without_stored(loads, APPLIED_LOADS, loads.columns))
    # Safe to broadcast: there is at most one row per load date.
    new_readings = readings.join(
        broadcast(new_loads), load_day == col("load_day"), "left_semi"
    )
    if store.folders(CURRENT_READINGS):
        store.upsert(
            CURRENT_READINGS,
            _deduplicate_stored_readings(new_readings),
            _merge_readings,
        )
    else:
        store.append(CURRENT_READINGS, _deduplicate_stored_readings(new_readings))
    store.append(APPLIED_LOADS, new_loads)


def _deduplicate_file_readings(valid_lines: DataFrame) -> DataFrame:
    """Return the last line for each timestamp in each file."""
    return top_n_per_group(valid_lines, READING_KEY, [desc("line_no")], 1).withColumns(
        {
            "from_file": lit(True),
            "loaded_at": col("fetched_at"),
            "stored_at": lit(None).cast("timestamp_ntz"),
            "stored_reading": lit(None).cast("double"),
        }
    )


def archive_readings_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert newly downloaded station files into the stored readings, keeping one row per key.

    The stored readings are committed first; the files then rewrite only the affected month
    partitions. Previously merged loads and files are skipped. Returns the number of inserted,
    updated and unchanged readings per station and parameter.
    """
    store = TableStore(spark, Output(spark, output_dir).path(READING_STORE))
    with store.change():
        _merge_new_loads(store, load_table(spark, data_dir, "station_readings"))
    files = _filter_new_or_updated_files(
        store, load_table(spark, data_dir, "station_archives")
    )
    with store.change():
        store.upsert(
            CURRENT_READINGS,
            _deduplicate_file_readings(_parse_and_quarantine_lines(store, files)),
            _merge_readings,
        )

    is_inserted = col("stored_at").isNull()
    is_unchanged = col("reading").eqNullSafe(col("stored_reading"))
    return (
        store.read(CURRENT_READINGS)
        .groupBy(*STATION_KEY)
        .agg(
            count_if(is_inserted).alias("n_inserted"),
            count_if(~is_inserted & ~is_unchanged).alias("n_updated"),
            count_if(~is_inserted & is_unchanged).alias("n_kept"),
            count("reading").alias("n_values"),
            avg("reading").alias("mean_reading"),
            F.max("observed_at").alias("latest_at"),
        )
    )


def station_catalog_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the weather service's parameter catalog and station lists from saved JSON files.

    The files in ``data_dir`` can have any name. They are written to the ``weather_parameters`` and
    ``stations`` tables, which the dataset build jobs read. Returns one row per station and
    parameter.
    """
    output = Output(spark, output_dir)
    catalog = output.table(
        "weather_parameters.parquet", read_parameter_catalog(spark, data_dir)
    )
    stations = output.table("stations.parquet", read_station_lists(spark, data_dir))
    titles = catalog.select(
        "param_key", col("title").alias("parameter_title"), "unit_name"
    )
    station_columns = [
        "title",
        "measuring_stations",
        "active",
        "latitude",
        "longitude",
        "height",
    ]
    timestamp_columns = {
        "covered_from": "from_ms",
        "covered_to": "to_ms",
        "updated_at": "updated_ms",
    }
    return stations.join(
        broadcast_if_small(titles, is_stored=True), "param_key", "left"
    ).select(
        *STATION_KEY,
        "parameter_title",
        "unit_name",
        *station_columns,
        *[
            from_epoch_millis(col(millis_column)).alias(name)
            for name, millis_column in timestamp_columns.items()
        ],
    )


def code_list_reconcile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    lists_dir: str | None = None,
) -> DataFrame:
    """Reconcile the full crop and pest code lists with the downloaded gradings.

    The result identifies listed codes with no gradings and graded codes missing from the lists.
    The lists are read from ``crops.json`` and ``pests.json`` in ``lists_dir`` (default:
    ``data_dir``) and written to the ``code_lists`` table.
    """
    listed_codes = read_code_lists(spark, lists_dir or data_dir)
    listed_codes = Output(spark, output_dir).table("code_lists", listed_codes)
    responses = parse_responses(
        repartition_scan(load_table(spark, data_dir, "grading_responses"))
    )
    pair_counts = (
        explode_response_gradings(responses).groupBy("groda", "skadegorare").count()
    )
    graded_codes = (
        pair_counts.toDF("crop", "pest", "n")
        .unpivot("n", ["crop", "pest"], "kind", "code")
        .dropna()
    )
    return (
        graded_codes.unionByName(
            listed_codes.withColumn("is_listed", lit(True)), allowMissingColumns=True
        )
        .fillna({"n": 0, "is_listed": False})
        .groupBy("kind", "code")
        .agg(F.max("is_listed").alias("is_listed"), F.sum("n").alias("n_gradings"))
    )
