"""DuckDB SQL equivalents of the ingestion jobs."""

from leafcast.plans.common_sql import day, parse_number_sql

_RECORDS_SCHEMA = """[{
    "groda": "VARCHAR", "sort": "VARCHAR", "skordear": "INTEGER",
    "latitud": "VARCHAR", "longitud": "VARCHAR",
    "lan": "VARCHAR", "jordart": "VARCHAR", "forfrukt": "VARCHAR",
    "graderingstillfalleList": [{
        "graderingsdatum": "VARCHAR", "graderingstyp": "VARCHAR", "utvecklingsstadium": "DOUBLE",
        "graderingList": [{"skadegorare": "VARCHAR", "matmetod": "VARCHAR",
                           "varde": "DOUBLE"}]}]}]"""

# Defines ``answers``, ``answer_visits`` and ``answer_gradings``.
RESPONSES_CTE = f"""
answers AS (
    SELECT response_id, fetched_at, http_status, from_json(
        CASE WHEN http_status = 200 AND json_valid(body_text)
            AND regexp_matches(body_text, '^\\s*\\[') THEN body_text END, '{_RECORDS_SCHEMA}') AS records
    FROM grading_responses),
answer_visits AS (
    SELECT response_id, fetched_at, record_pos, record.groda, record.sort AS sortnamn,
           record.skordear, {parse_number_sql("record.latitud")} AS northing,
           {parse_number_sql("record.longitud")} AS easting, unnest(record.graderingstillfalleList) AS visit,
           (generate_subscripts(record.graderingstillfalleList, 1) - 1)::INTEGER AS visit_pos
    FROM (SELECT response_id, fetched_at, unnest(records) AS record,
                 (generate_subscripts(records, 1) - 1)::INTEGER AS record_pos FROM answers)),
answer_gradings AS (
    SELECT * EXCLUDE (visit, grading), {day("visit.graderingsdatum")} AS graderingsdatum,
           visit.utvecklingsstadium AS stage, grading.skadegorare, grading.matmetod, grading.varde
    FROM (SELECT *, unnest(visit.graderingList) AS grading,
                 (generate_subscripts(visit.graderingList, 1) - 1)::INTEGER AS grading_pos
          FROM answer_visits))"""

RESPONSE_VERDICTS = f"""
WITH {RESPONSES_CTE}
SELECT response_id,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'refused' WHEN records IS NULL
            THEN 'malformed' WHEN len(records) = 0 THEN 'empty' ELSE 'ok' END AS verdict,
       len(records) AS n_records,
       CASE WHEN records IS NOT NULL THEN coalesce(visits, 0) END AS n_visits,
       CASE WHEN records IS NOT NULL THEN coalesce(gradings, 0)::BIGINT END AS n_gradings,
       CASE WHEN records IS NOT NULL THEN coalesce(visits - dated, 0) END AS n_undated
FROM answers LEFT JOIN (
    SELECT response_id, count(*) AS visits, sum(len(visit.graderingList)) AS gradings,
           count({day("visit.graderingsdatum")}) AS dated
    FROM answer_visits GROUP BY ALL) USING (response_id)
"""

RESPONSE_GRADINGS = f"""
WITH {RESPONSES_CTE}
SELECT response_id, record_pos, visit_pos, grading_pos, groda, sortnamn, skordear, northing,
       easting, graderingsdatum, stage, skadegorare, matmetod, varde
FROM answer_gradings
"""

ARCHIVE_READINGS = f"""
WITH lines AS (
    SELECT station_id, param_key, unnest(texts) AS line,
           generate_subscripts(texts, 1)::INTEGER AS line_no
    FROM (SELECT *, regexp_split_to_array(ltrim(csv_text, chr(65279)), '\\r?\\n') AS texts
          FROM station_archives)),
headers AS (
    SELECT station_id, param_key, min(line_no) AS header_no,
           string_split(arg_min(line, line_no), ';') AS header
    FROM lines WHERE contains(line, 'Kvalitet') GROUP BY ALL),
split AS (
    SELECT *, string_split(line, ';') AS fields, list_position(header, 'Kvalitet') AS quality_at,
           CASE WHEN header[1] = 'Datum' THEN fields[1] || ' ' || fields[2] ELSE fields[1] END
               AS moment
    FROM lines JOIN headers USING (station_id, param_key) WHERE line_no > header_no)
SELECT station_id, param_key, line_no, header[quality_at - 1] AS parameter_title,
       TRY_CAST(moment AS TIMESTAMP) AS observed_at,
       {parse_number_sql("trim(fields[quality_at - 1], ' ')")} AS reading,
       nullif(fields[quality_at], '') AS quality
FROM split WHERE strftime(TRY_CAST(moment AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = moment
"""

# Defines ``merged``: each reading ``before`` and ``after`` the files are applied.
MERGED_READINGS_CTE = f"""
stored AS (
    SELECT station_id, param_key, observed_at, reading AS before, true AS is_stored
    FROM main.station_readings
    QUALIFY row_number() OVER (PARTITION BY station_id, param_key, observed_at
                               ORDER BY loaded_at DESC, reading DESC NULLS LAST) = 1),
files AS (
    SELECT station_id, param_key, observed_at, reading, true AS is_filed FROM ({ARCHIVE_READINGS})
    QUALIFY row_number() OVER (PARTITION BY station_id, param_key, observed_at
                               ORDER BY line_no DESC) = 1),
merged AS (
    SELECT *, CASE WHEN is_filed THEN reading ELSE before END AS after
    FROM stored FULL JOIN files USING (station_id, param_key, observed_at))"""

MERGED_READING_COUNTS = f"""
WITH {MERGED_READINGS_CTE}
SELECT station_id, param_key, count(*) FILTER (is_stored IS NULL) AS n_inserted,
       count(*) FILTER (is_stored AND before IS DISTINCT FROM after) AS n_updated,
       count(*) FILTER (is_stored AND before IS NOT DISTINCT FROM after) AS n_kept,
       count(after) AS n_values, avg(after) AS mean_reading, max(observed_at) AS latest_at
FROM merged GROUP BY ALL
"""
