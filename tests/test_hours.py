"""Tests for parsing opening hours from Spanish free text."""

from collections import defaultdict

from tests.support import create_df, collect_sorted_rows
from venuelake.plans.dashboard.hours import parse_opening_intervals
from venuelake.schemas import SILVER_SCHEMAS


def test_parses_opening_hours_phrases(spark):
    unparseable = [
        None,
        "",
        "consultar",
        "25:00 - 26:00",
        "5:75 - 9:00",
        "300-400",
        "Sala 5-18",
        "6-12 y 14-25",
    ]
    unparseable += [
        "Cerrado de 13:00 a 15:00",
        "Cerrado del 1 al 15 de agosto",
        "Abierto del 5 al 17 de abril",
    ]
    unparseable += [
        "de 8 a 12 y de 4 a 8",
        "de 9 a 5",
        "de 8 p.m. a 11",
        "de 7 a.m. a 15 p.m.",
    ]
    unparseable += [
        "de 9 a 21, cerrado de 2 a 4",
        "de 14 a 16 cerrado",
        "hasta las 24 horas",
        "desde las 6",
    ]
    expected = {
        "05:00 - 22:00": [("clock", 300, 1320)],
        "22:00-6:00": [("clock", 1320, 1800)],
        "de 5 a.m. a 10 p.m.": [("phrase", 300, 1320)],
        "5:30AM–12PM": [("phrase", 330, 720)],
        "12 a. m. a 12:15 p. m.": [("phrase", 0, 735)],
        "de 6 a.m. a 1 p.m. y de 4 a 9 p.m.": [
            ("phrase", 360, 780),
            ("phrase", 960, 1260),
        ],
        "de 9 a 2 p.m.": [("phrase", 540, 840)],
        "Desde las 7 de la MAÑANA hasta las 2 de la noche": [("phrase", 420, 1560)],
        "de mediodía a medianoche": [("phrase", 720, 1440)],
        "de 6h30 a 24 horas, festivos cerrado": [("phrase", 390, 1440)],
        "Abierto 24 horas": [("all_day", 0, 1440)],
        "todo el día": [("all_day", 0, 1440)],
        " CERRADO todo el día": [("closed", None, None)],
        "de 6 a 22, cerrado de 14 a 16": [("phrase", 360, 840), ("phrase", 960, 1320)],
        "de 6 a 22; de 14 a 16 cerrado": [("phrase", 360, 840), ("phrase", 960, 1320)],
        "Cerrado de 14 a 16, abierto de 6 a 22": [
            ("phrase", 360, 840),
            ("phrase", 960, 1320),
        ],
        "8-20 y cerrado 10-11, 15-21": [("phrase", 480, 600), ("phrase", 660, 900)],
        "21:30 - 6:45, cerrado 1 - 3": [("phrase", 1290, 1500), ("phrase", 1620, 1845)],
        "24 horas y cerrado de 2:30 a 3:30": [
            ("phrase", 0, 150),
            ("phrase", 210, 1440),
        ],
        "7-15:30 y 12-21:45": [("phrase", 420, 1305)],
        "de 6 a 22, cerrado del 1 al 15 de agosto": [("phrase", 360, 1320)],
        "de 7 a mediodi\u0301a": [("phrase", 420, 720)],
        **dict.fromkeys(unparseable, [("unreadable", None, None)]),
    }
    schedules_df = create_df(
        spark,
        [(1, "Monday", None, text) for text in expected],
        SILVER_SCHEMAS["schedules"],
    )
    actual = defaultdict(list)
    for text, *interval in collect_sorted_rows(
        parse_opening_intervals(schedules_df),
        "opening_hours",
        "reading",
        "start_minute",
        "end_minute",
    ):
        actual[text].append(tuple(interval))
    assert actual == expected


def test_intervals_round_trip_through_phrase_format(spark):
    def format_12_hour_time(minute: int) -> str:
        hour = minute // 60 % 24
        return f"{hour % 12 or 12}{f':{minute % 60}' if minute % 60 else ''} {'a.m.' if hour < 12 else 'p.m.'}"

    intervals = [
        (start, start + duration)
        for start in range(0, 1440, 90)
        for duration in range(30, 1440, 150)
    ]
    rows = [
        (
            i,
            "Monday",
            None,
            f"de {format_12_hour_time(start)} a {format_12_hour_time(end)}",
        )
        for i, (start, end) in enumerate(intervals)
    ]
    parsed_df = parse_opening_intervals(
        create_df(spark, rows, SILVER_SCHEMAS["schedules"])
    )
    assert collect_sorted_rows(
        parsed_df, "location_id", "start_minute", "end_minute"
    ) == [(i, *interval) for i, interval in enumerate(intervals)]
