"""Tests that ingestion jobs quarantine invalid input, recover from failures and are idempotent."""

import json
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit

from leafcast.plans import ingest, ingest_sql
from leafcast.sources.catalog import read_parameter_catalog, read_station_lists
from leafcast.sources.responses import QUARANTINE
from leafcast.sources.store import StoredTable, TableStore
from leafcast.sources.tables import declared_schema
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    read_rows,
    run_sql,
    stopped_at_commit,
)

INGEST_CASES = [
    (ingest.grading_response_ingest, "grading_responses", ingest_sql.RESPONSE_GRADINGS),
    (ingest.station_archive_ingest, "station_archives", ingest_sql.ARCHIVE_READINGS),
]
NUMBERS_TABLE = StoredTable("numbers", "id bigint", lambda: col("id") % 3)


@pytest.mark.parametrize(
    ("job", "table", "statement"), INGEST_CASES, ids=["responses", "archives"]
)
def test_ingests_exactly_once_across_failures_and_reruns(
    spark, awkward_dir, tmp_path, job, table, statement
):
    rows = read_rows(awkward_dir, table)
    data_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    append_parquet_file(data_dir, table, rows[:3])
    n_loaded = job(spark, str(data_dir), output_dir).count()
    append_parquet_file(data_dir, table, rows[3:])
    with stopped_at_commit():
        job(spark, str(data_dir), output_dir)

    expected = run_sql(statement, awkward_dir)
    assert 0 < n_loaded < len(expected[1])
    for _ in range(2):
        assert_same_rows(job(spark, str(data_dir), output_dir), expected)


def test_quarantines_invalid_responses_and_partitions_by_crop(
    spark, awkward_dir, tmp_path
):
    gradings_df = ingest.grading_response_ingest(spark, awkward_dir, tmp_path)
    store = TableStore(spark, f"{tmp_path}/grading_store")
    statuses = [
        row[:2] for row in run_sql(ingest_sql.RESPONSE_VERDICTS, awkward_dir)[1]
    ]
    quarantined = store.read(QUARANTINE).select("response_id", "reason").collect()
    assert sorted(quarantined) == sorted(
        row for row in statuses if row[1] not in ("ok", "empty")
    )

    triticale_df = store.read(ingest.LOADED_GRADINGS, ["ragvete"])
    is_triticale = "groda = 'Rågvete'"
    assert triticale_df.count() < gradings_df.count()
    assert_same_rows(
        triticale_df.filter(is_triticale)[gradings_df.columns],
        gradings_df.filter(is_triticale),
    )


def test_ingests_station_files_from_directory(spark, awkward_dir, tmp_path):
    cache_dir = tmp_path / "cache"
    cache_dir.mkdir()
    (cache_dir / "read-me.csv").write_text("not a station file")
    for row in read_rows(awkward_dir, "station_archives"):
        filename = f"{row['param_key']}-{row['station_id']}.csv"
        (cache_dir / filename).write_bytes((row["csv_text"] or "").encode())

    loaded_df = ingest.station_archive_ingest(
        spark, "unused", tmp_path, files_dir=str(cache_dir)
    )

    assert_same_rows(loaded_df, run_sql(ingest_sql.ARCHIVE_READINGS, awkward_dir))
    archive_store = TableStore(spark, f"{tmp_path}/archive_store")
    quarantined = archive_store.read(ingest.QUARANTINED_TEXT).collect()
    missing_header_keys = {
        row[:2] for row in quarantined if row["reason"] == "no header"
    }
    assert missing_header_keys == {(3, "2"), (1, "5"), (2, "5")}
    assert sorted(row["line_no"] for row in quarantined if row[:2] == (0, "2")) == [
        9,
        10,
        11,
        14,
    ]


def test_only_newer_fetch_replaces_station_file(spark, tmp_path):
    # These files are synthetic test data.
    def make_station_csv(*readings):
        lines = [
            f"2023-01-0{day};00:00:00;{value};G"
            for day, value in enumerate(readings, 1)
        ]
        return "\n".join(["Datum;Tid (UTC);Luft;Kvalitet;;Tidsutsnitt:", *lines])

    def ingest_batch(day, *texts):
        metadata = {"param_key": "2", "fetched_at": datetime(2024, 1, day)}
        rows = [
            metadata | {"station_id": station_id, "csv_text": text}
            for station_id, text in enumerate(texts)
        ]
        append_parquet_file(tmp_path / str(day), "station_archives", rows)
        loaded_df = ingest.station_archive_ingest(
            spark, str(tmp_path / str(day)), tmp_path
        )
        return sorted(loaded_df.select("station_id", "reading").collect())

    assert ingest_batch(2, make_station_csv(1), "<html>", make_station_csv(9)) == [
        (0, 1),
        (2, 9),
    ]
    assert ingest_batch(3, make_station_csv(2, 3), make_station_csv(4)) == [
        (0, 2),
        (0, 3),
        (1, 4),
        (2, 9),
    ]
    assert ingest_batch(1, make_station_csv(5), "<html>") == [
        (0, 2),
        (0, 3),
        (1, 4),
        (2, 9),
    ]
    assert (
        TableStore(spark, f"{tmp_path}/archive_store")
        .read(ingest.QUARANTINED_TEXT)
        .isEmpty()
    )


def test_ingests_saved_responses_from_directory(spark, awkward_dir, tmp_path):
    for row in read_rows(awkward_dir, "grading_responses"):
        if row["http_status"] == 200:
            (tmp_path / f"{row['response_id']}.json").write_bytes(
                (row["body_text"] or "").encode()
            )
    loaded_df = ingest.grading_response_ingest(spark, "unused", files_dir=str(tmp_path))
    expected_df = ingest.grading_response_ingest(spark, awkward_dir)
    assert_same_rows(loaded_df.drop("response_id"), expected_df.drop("response_id"))


def test_upsert_is_crash_safe_and_idempotent(spark, awkward_dir, tmp_path):
    def read_current():
        return TableStore(spark, f"{tmp_path}/reading_store").read(
            ingest.CURRENT_READINGS
        )

    with stopped_at_commit(after=1):
        ingest.archive_readings_upsert(spark, awkward_dir, tmp_path)
    keys_sql = (
        "SELECT DISTINCT station_id, param_key, observed_at FROM station_readings"
    )
    expected_keys = run_sql(keys_sql, awkward_dir)
    assert_same_rows(read_current().select(expected_keys[0]), expected_keys)

    ingest.archive_readings_upsert(spark, awkward_dir, tmp_path)
    merged_df = read_current()
    files_before = set(tmp_path.rglob("*.parquet"))
    rerun_df = ingest.archive_readings_upsert(spark, awkward_dir, tmp_path)
    assert_same_rows(read_current(), merged_df)
    assert set(tmp_path.rglob("*.parquet")) == files_before
    assert_same_rows(rerun_df, run_sql(ingest_sql.MERGED_READING_COUNTS, awkward_dir))


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with store.change():
        store.append(NUMBERS_TABLE, spark.range(6))
    paths_before = dict(store.folders(NUMBERS_TABLE))
    with store.change():
        store.upsert(
            NUMBERS_TABLE,
            spark.range(3, 10, 3),
            lambda old_df, new_df: old_df.union(new_df).distinct(),
        )
    assert [
        name
        for name in paths_before
        if store.folders(NUMBERS_TABLE)[name] != paths_before[name]
    ] == ["0"]
    assert sorted(row["id"] for row in store.read(NUMBERS_TABLE).collect()) == [
        *range(7),
        9,
    ]


def test_append_compacts_partition_over_folder_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("leafcast.sources.store.MOST_FOLDERS", 2)
    store = TableStore(spark, str(tmp_path))
    for start, end in ((0, 2), (3, 4), (6, 8)):
        with store.change():
            store.append(NUMBERS_TABLE, spark.range(start, end))
    assert {
        name: len(paths) for name, paths in store.folders(NUMBERS_TABLE).items()
    } == {"0": 1, "1": 2}
    assert sorted(row["id"] for row in store.read(NUMBERS_TABLE).collect()) == [
        0,
        1,
        3,
        6,
        7,
    ]


def test_keyed_table_returns_latest_rows_and_compaction_skips_large_folder(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("leafcast.sources.store.MOST_FOLDERS", 2)
    store = TableStore(spark, str(tmp_path))
    table = StoredTable("t", "id long, n int", key=["id"])
    for batch_id, n_rows in enumerate([50_000, 3, 2, 1]):
        with store.change():
            store.append(table, spark.range(n_rows).withColumn("n", lit(batch_id)))
    assert [path[:4] for path in store.folders(table)["all"]] == ["t/1-", "t/4-"]
    assert store.read(table).orderBy("id").take(5) == [
        (0, 3),
        (1, 2),
        (2, 1),
        (3, 0),
        (4, 0),
    ]


def test_rejects_concurrent_writer(spark, tmp_path):
    first_writer = TableStore(spark, str(tmp_path))
    second_writer = TableStore(spark, str(tmp_path))
    with first_writer.change():
        first_writer.append(NUMBERS_TABLE, spark.range(2))
    with pytest.raises(FileExistsError), second_writer.change():
        second_writer.append(NUMBERS_TABLE, spark.range(50))
    assert second_writer.read(NUMBERS_TABLE).count() == 2


def test_parses_weather_service_json_into_declared_schemas(spark, tmp_path):
    # These documents are synthetic test data.
    links = [
        {"rel": "self", "type": "application/json", "href": "https://example.org/2"}
    ]
    parameter = {
        "key": "2",
        "title": "Luft",
        "geoBox": {"maxLatitude": 69.1},
        "link": links,
    }
    station = {
        "id": 7,
        "measuringStations": "CORE",
        "from": -5,
        "to": 9,
        "latitude": 56.5,
    }
    (tmp_path / "catalog.json").write_text(
        json.dumps({"resource": [parameter]}, indent=1)
    )
    (tmp_path / "2.json").write_text(
        json.dumps({"key": "2", "station": [station, {"id": 8}]})
    )

    catalog_df = read_parameter_catalog(spark, f"{tmp_path}/catalog.json")
    stations_df = read_station_lists(spark, f"{tmp_path}/2.json")

    assert (
        catalog_df.schema.simpleString()
        == declared_schema("weather_parameters").simpleString()
    )
    assert (
        stations_df.schema.simpleString() == declared_schema("stations").simpleString()
    )
    parameters_df = catalog_df.select(
        "param_key", "geo_box.max_latitude", "links.media_type"
    )
    assert parameters_df.collect() == [("2", 69.1, ["application/json"])]
    coverage_df = stations_df.select(
        "station_id", "param_key", "measuring_stations", "from_ms", "to_ms"
    )
    assert coverage_df.collect() == [
        (7, "2", "CORE", -5, 9),
        (8, "2", None, None, None),
    ]
