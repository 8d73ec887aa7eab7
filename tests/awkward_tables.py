"""Small edge-case tables with nulls, ties, duplicates, skewed keys and malformed text.

All data, including the corrupted responses and files, is synthetic.
"""

import json
import unicodedata
from datetime import date, datetime, timedelta
from random import Random

from leafcast.domain import (
    BLOTCH,
    CROP_PESTS,
    LEAF_METHOD,
    RATED_PESTS,
    TRITICALE,
    WEATHER_COLUMNS,
    WINTER_WHEAT,
    pest_columns,
    plain_name,
)

HOT_KEY_SITE = ("6193400", "402900")
GRID_SITES = [
    (str(6_190_000 + 3000 * i), str(400_000 + 3000 * j))
    for i in range(3)
    for j in range(3)
]
EDGE_CASE_SITES = [
    ("6193400.0", "402900.00"),
    ("6193400.5", "402900"),
    ("7500000", "750000"),
    ("402900", "6193400"),
    ("46185000", "402900"),
    ("6193400", "-402900"),
    ("55.9", "13.4"),
    ("0", "0"),
    ("nan", "inf"),
    ("", ""),
    (" 6193400", "402900"),
    ("6193400\n", "402900"),
    ("6.1934e6", "402900"),
    (None, "402900"),
]
EDGE_CASE_DATES = [
    None,
    "",
    "2021-02-30",
    "2021-5-3",
    "2021-05-03 ",
    "2021-05-03T00:00",
    "2021-01-03",
]
COMMON_CROPS = [WINTER_WHEAT] * 5 + [TRITICALE] * 4
EDGE_CASE_CROPS = [
    "HÖSTVETE",
    "rågvete",
    "Höstvete ",
    unicodedata.normalize("NFD", "Höstvete"),
    "",
    None,
]
SAMPLE_STRINGS = [
    "Alfa",
    "Beta",
    "Örn",
    "alfa",
    " Alfa ",
    "",
    None,
    'a,"b"',
    "a\nb",
    "a\r\nb\r",
    "\\",
    "#😀",
]
SEASON_START = date(2021, 4, 19)
START_MS = 1_451_606_400_000
END_MS = 1_704_067_200_000


def _maybe_edge_case(rng, default, edge_cases, probability=0.15):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_grading(rng):
    pest = rng.choice([BLOTCH, BLOTCH, "Gulrost", "Brunrost", "Nederbörd"])
    grading = {
        "skadegorare": _maybe_edge_case(rng, pest, [None, "", "svartpricksjuka"]),
        "matmetod": _maybe_edge_case(rng, LEAF_METHOD, ["mm", "% ang blad 1-3", None]),
        "varde": _maybe_edge_case(rng, rng.choice([0.0, 0.1, 5.0, 37.5]), [None, -1.0]),
    }
    return _maybe_edge_case(rng, grading, [None], 0.04)


def _generate_season(rng, series_id):
    weeks = [0, 11, *rng.choices(range(12), k=rng.randint(0, 8))]
    start = SEASON_START + timedelta(days=rng.choice([0, 0, 1, 364]))
    visit_dates = [start + timedelta(weeks=week) for week in weeks]
    if series_id % 10 == 0:
        visit_dates += [start + timedelta(days=day) for day in range(14)]
    rng.shuffle(visit_dates)
    visits = [
        {
            "graderingsdatum": _maybe_edge_case(
                rng, visit_date.isoformat(), EDGE_CASE_DATES, 0.06
            ),
            "graderingstyp": rng.choice(["Veckovis", "Slut", None]),
            "utvecklingsstadium": _maybe_edge_case(
                rng, float(rng.choice([30, 31, 65])), [None]
            ),
            "graderinglist": _maybe_edge_case(
                rng, [_generate_grading(rng) for _ in range(5)], [None, []], 0.08
            ),
        }
        for visit_date in visit_dates
    ]
    site = _maybe_edge_case(
        rng, rng.choice([HOT_KEY_SITE] * 9 + GRID_SITES), EDGE_CASE_SITES, 0.25
    )
    return {
        "series_id": series_id,
        "groda": _maybe_edge_case(rng, rng.choice(COMMON_CROPS), EDGE_CASE_CROPS),
        "sortnamn": rng.choice(SAMPLE_STRINGS),
        "skordear": rng.choice([2021, None]),
        "latitud": site[0],
        "longitud": site[1],
        "lan": rng.choice(["Skåne", None]),
        "broddbehandling": rng.choice(SAMPLE_STRINGS),
        "graderingstillfallelist": _maybe_edge_case(
            rng, visits, [None, [], [None, *visits]], 0.1
        ),
    }


def service_record(season):
    """Convert a field season to a record with the grading service's field names."""
    payload = json.dumps(
        {key: value for key, value in season.items() if key != "series_id"}
    )
    for old, new in (
        ("sortnamn", "sort"),
        ("llelist", "lleList"),
        ("inglist", "ingList"),
    ):
        payload = payload.replace(old, new)
    return json.loads(payload)


def _generate_responses(rng, seasons):
    records = [service_record(season) for season in seasons[:40]]
    records[0] |= {
        "latitud": 6193400,
        "longitud": 402900,
        "unknown": {"nested": [1, None]},
    }
    bodies = [
        json.dumps(
            rng.sample(records, 4), ensure_ascii=bool(n % 2), indent=n % 3 or None
        )
        for n in range(24)
    ]
    valid_body = json.dumps(records[:2])
    malformed_bodies = [
        valid_body[:-1],
        valid_body[:400],
        valid_body + "]",
        valid_body + valid_body,
        json.dumps(records[0]),
        "null",
    ]
    suffixes = [
        ',"total":1',
        ',"complete":true} junk',
        ',"records":[]',
        ',"body":[]',
        "}} junk",
    ]
    malformed_bodies += [
        *[valid_body + suffix for suffix in suffixes],
        '[],"error":"timeout"',
    ]
    bodies += [
        f" \n{valid_body}\n",
        "[]",
        " [ ] ",
        "[null, {}]",
        "",
        "<html>",
        None,
        *malformed_bodies,
    ]
    return [
        {
            "response_id": response_id,
            "fetched_at": datetime(2024, 3, 10, 2, rng.choice([0, 30])),
            "asked_from": date(2021, 1, 1),
            "asked_to": date(2023, 1, 1),
            "http_status": {3: 500, 5: None}.get(response_id, 200),
            "body_text": body,
        }
        for response_id, body in enumerate(bodies)
    ]


def _generate_stations(rng):
    coordinates = [
        (55.8, 13.4),
        (55.8, 13.4),
        (55.9, 13.5),
        (56.1, 13.2),
        (56.3, 13.9),
        (67.0, 20.0),
    ]
    return [
        {
            "station_id": station_id,
            "param_key": param_key,
            "measuring_stations": _maybe_edge_case(
                rng, "CORE", ["ADDITIONAL", "core", None]
            ),
            "active": rng.choice([True, False, None]),
            "latitude": _maybe_edge_case(
                rng, coordinates[station_id % 6][0], [None], 0.08
            ),
            "longitude": coordinates[station_id % 6][1],
            "from_ms": _maybe_edge_case(
                rng, -86_400_123, [START_MS, START_MS - 1, None]
            ),
            "to_ms": _maybe_edge_case(rng, END_MS + 1, [END_MS, None]),
        }
        for station_id in range(9)
        for param_key in ("2", "5", "6", "10", "39", "99")
    ]


def _generate_readings(rng):
    start = datetime(2021, 4, 10)
    timestamps = [start + timedelta(hours=12 * step) for step in range(70)]
    timestamps += [
        datetime(2016, 1, 1),
        datetime(2016, 1, 1, 0, 0, 1),
        datetime(2024, 1, 1),
    ]
    timestamps += [datetime(2023, 12, 31, 23, 59, 59), datetime(2021, 3, 14, 2, 30)]
    return [
        {
            "station_id": station_id,
            "param_key": param_key,
            "observed_at": timestamp,
            "reading": _maybe_edge_case(
                rng, round(rng.uniform(-5, 20), 1), [None], 0.3
            ),
            "quality": rng.choice(["G", "Y", None]),
            "loaded_at": datetime(2024, 2, rng.randint(1, 2)),
        }
        for station_id in range(8)
        for param_key in ("2", "5", "6", "39")[: 2 + station_id % 3]
        for timestamp in timestamps
        for _ in range(rng.choice([0, 1, 1, 2]) * (8 if station_id == 1 else 1))
    ]


def _generate_archives():
    hourly_header = "Datum;Tid (UTC);Lufttemperatur;Kvalitet;;Tidsutsnitt:"
    daily_header = "Från Datum Tid (UTC);Till Datum Tid (UTC);Representativt dygn;Regn;Kvalitet;;Tidsutsnitt:"
    hourly_lines = [
        "2021-04-10;00:00:00;1.5;G;;Kvalitet noteras",
        "2021-04-10;12:00:00; -2 ;Y",
        "2021-04-10;12:00:00;;",
        "",
        "2021-04-11;00:00:00;3,5;G",
        "2021-04-11;24:00:00;1;G",
        "2021-02-30;00:00:00;1;G",
        "2021-04-11;1:00:00;1;G",
        "2021-03-14;02:30:00;--;G",
        "2025-01-01;06:00:00;7",
        "2025-01-02;06:0",
    ]
    daily_line = "2021-04-10 00:00:00;2021-04-11 00:00:00;2021-04-10;4.0;G"
    csv_texts = {
        (0, "2"): "\n".join(["Namn;Nät", "", hourly_header, *hourly_lines]),
        (1, "2"): "\ufeff" + "\r\n".join([hourly_header, *hourly_lines, ""]),
        (2, "2"): hourly_header,
        (3, "2"): "<html>ingen kvalitet</html>",
        (0, "5"): "\ufeff"
        + "\r\n".join([daily_header, daily_line, daily_line, "2021-04-12 00:00:00"]),
        (1, "5"): "",
        (2, "5"): None,
        (77, "5"): "\n".join(["x"] * 30 + [daily_header, daily_line]),
    }
    fetched_at = datetime(2020, 1, 1)
    return [
        {
            "station_id": station_id,
            "param_key": key,
            "fetched_at": fetched_at,
            "csv_text": text,
        }
        for (station_id, key), text in csv_texts.items()
    ]


def _generate_panel(rng):
    points = ["POINT (13.4 55.87)"] * 4 + ["POINT (13.55 56)", "POINT (20.125 66.5)"]
    edge_case_points = [
        "POINT(13.4 55.87)",
        "POINT EMPTY",
        "POINT (13.4 55.87) ",
        "POINT (14 -3.5)",
    ]
    rows = []
    for series_id in rng.sample(range(-50, 10**12), 89) + [-7]:
        crop = rng.choice([WINTER_WHEAT] * 4 + list(CROP_PESTS) + ["Havre"])
        n_visits = 70 if series_id < 0 else rng.choice([1, 2, 3, 6, 9, 12])
        crop = WINTER_WHEAT if series_id < 0 else crop
        visit_date = rng.choice(
            [SEASON_START, SEASON_START, date(2021, 12, 20), date(2022, 5, 2)]
        )
        series_fields = {
            "series_id": series_id,
            "groda": crop,
            "geometry_wkt": _maybe_edge_case(rng, rng.choice(points), edge_case_points),
            "ekologisk": rng.choice([True, False, False, None]),
            **{
                name: rng.choice(SAMPLE_STRINGS)
                for name in ("sortnamn", "jordart", "forfrukt", "plojt")
            },
        }
        growth_rate = rng.choice([0, 0, 0.1, 0.5, 3])
        for visit in range(n_visits):
            visit_date += timedelta(
                days=1 if n_visits > 52 else rng.choice([1, 7, 7, 20])
            )
            values = {name: round(rng.uniform(0, 30), 2) for name in WEATHER_COLUMNS}
            for pest in pest_columns(crop) if crop in CROP_PESTS else []:
                values[pest] = (
                    0.1
                    if pest == "brunrost"
                    else growth_rate * (visit + rng.randint(0, 2))
                )
            values = {
                name: _maybe_edge_case(rng, value, [None], 0.02)
                for name, value in values.items()
            }
            date_fields = {
                "graderingsdatum": visit_date,
                "iso_week": visit_date.isocalendar().week,
            }
            rows.append(
                series_fields
                | values
                | date_fields
                | {"utvecklingsstadium": 30.0 + visit}
            )
    rng.shuffle(rows)
    return rows


def _generate_point_weather(rng):
    temperature_columns = ("avg_temp", "min_temp", "max_temp")
    return [
        {
            "request_id": request_id,
            "longitude": 13.4,
            "latitude": rng.choice([55.87, 55.87, 55.870001]),
            "weather_date": SEASON_START + timedelta(days=rng.randrange(60)),
            **{
                name: _maybe_edge_case(rng, rng.expovariate(0.1), [None], 0.5)
                for name in temperature_columns
            },
        }
        for request_id in range(200)
    ]


def _generate_forecast_log(rng):
    def make_row(pest, model, actual, predicted):
        return {
            "series_id": rng.randrange(6),
            "graderingsdatum": date(2020, 12, 25) + timedelta(days=rng.randrange(12)),
            "groda": WINTER_WHEAT,
            "skadegorare": pest,
            "model_name": model,
            "fold_no": rng.randrange(4),
            "actual": actual,
            "predicted": predicted,
        }

    actuals = [None, 0.0, 30.0, 45.5, 80.0]
    forecasts = [None, -9.0, 20.0, 55.5, 140.0]
    rows = [
        make_row(BLOTCH, model, rng.choice(actuals), rng.choice(forecasts))
        for model in "aab" * 90
    ]
    rows += [make_row("Gulrost", model, 0.1, 0.1) for model in "ba" * 7]
    rows += [make_row("Gulrost", "c", 0.1, 0.2) for _ in range(7)]
    rows += [make_row(BLOTCH, "c", 50.0, 1e6), make_row("Mjöldagg", "c", 1.0, 1.0)]
    return [*rows, *rows[:9], make_row("Brunrost", "d", None, 3.0)]


def _generate_trend_scores(rng):
    scores = [-2000.0, -1.5, -0.0, 0.0, 0.25, 0.25, 3.0, 1500.0]
    invalid_activations = [None, [], [1.0], [1.0, None], [1.0, 2.0, 3.0]]
    return [
        {
            "sample_id": sample_id,
            "trend_label": _maybe_edge_case(rng, rng.choice([1, 0, -1]), [None, 2]),
            "activations": _maybe_edge_case(
                rng, rng.choices(scores, k=2), invalid_activations
            ),
        }
        for sample_id in range(200)
    ]


def generate_edge_case_tables():
    """Generate deterministic rows for every input table, keyed by table name."""
    rng = Random(7)
    seasons = [
        _generate_season(rng, series_id) for series_id in rng.sample(range(1000), 150)
    ]
    seasons += [season | {"series_id": -1 - n} for n, season in enumerate(seasons[:12])]
    ratings = [
        {"variety": variety}
        | {plain_name(p): rng.choice([2, 5, 9, None]) for p in RATED_PESTS[1:]}
        for variety in ("Alfa", "Beta", "Örn", "", "Gamma")
    ]
    return {
        "field_seasons": seasons,
        "grading_responses": _generate_responses(rng, seasons),
        "variety_ratings": ratings,
        "weather_parameters": [
            {"param_key": key, "title": "Luft"} for key in ("2", "5", "404")
        ],
        "stations": _generate_stations(rng),
        "station_readings": _generate_readings(rng),
        "station_archives": _generate_archives(),
        "crop_panel": _generate_panel(rng),
        "point_weather": _generate_point_weather(rng),
        "forecast_log": _generate_forecast_log(rng),
        "trend_scores": _generate_trend_scores(rng),
    }
