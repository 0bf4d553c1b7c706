"""Small input tables sampled from edge-case values. All data, including the malformed text, is synthetic.

The data is skewed: one club and one city account for about a third of the rows. The dates have gaps, and one day has
no valid rows.
"""

import json
import random
from datetime import datetime, timedelta

from tests.support import make_timestamp, day

NAN, INFINITY = float("nan"), float("inf")

DAYS = [day(1), day(2), day(5), day(12)]
UNUSABLE_DAY = day(3)

IDS = [7] * 14 + [-5, 0, 2**63 - 1, -(2**63), None, *range(10, 33)]
RAW_IDS = [
    *(str(club_id) for club_id in IDS if club_id is not None),
    None,
    "07",
    " 7\t",
    "+10",
    "7.0",
    "",
    "L-1",
    "9" * 20,
    "٧",
]
CITIES = ["Río Alto"] * 5 + [
    "RIO  ALTO",
    "Río Alto ",
    "\tRío Alto",
    "",
    " ",
    None,
    "Ñu",
    "nu",
    "Zeta",
    "😀",
]
TEXTS = [
    None,
    "",
    " ",
    "a",
    " a ",
    "A",
    "á",
    "b\t",
    "￮",
    "😀",
    "{x}",
    '["y"]',
    'say "{"',
    "back\\slash",
]
NUMBERS = [
    None,
    "100",
    "100.00",
    " 1e2 ",
    "90",
    "111",
    "250.",
    ".5",
    "0",
    "-0",
    "-20",
    "4,6",
    "NaN",
    "1e999",
    "1d",
    "",
]
PRICES = [
    None,
    100.0,
    100.0,
    110.0,
    90.0,
    95.0,
    120.0,
    200.0,
    1000.0,
    0.0,
    -3.0,
    NAN,
    INFINITY,
    -INFINITY,
]
FLAGS = [None, "true", " TRUE ", "y", "1", "No", "0", "si", "", "on"]
HOURS = [
    *(
        None,
        "",
        "Cerrado",
        "05:00 - 22:00",
        "5:00-22:00",
        " 6:30 -7:01 ",
        "22:00 - 06:00",
        "00:00 - 24:00",
    ),
    *(
        "10:00 - 10:00",
        "23:59 - 0:00",
        "24:00 - 05:00",
        "05:00 - 24:01",
        "05:60 - 07:00",
        "05:00 - 22:00\n",
    ),
]
POSITIONS = [
    *[(10.0, 20.0)] * 4,
    *((10 + step * 0.0061, 20 + step**2 * 0.0007) for step in range(1, 9)),
    *(
        (89.9991, 10.0),
        (89.9993, -170.0),
        (-16.5, 179.9991),
        (-16.5, -179.9986),
        (0.0, -0.0156),
        (-33.0, 151.0),
    ),
    *((0.0, 0.0), (91.0, 0.0), (None, 5.0), (5.0, None), (NAN, 1.0), (1.0, INFINITY)),
]
BAD_LINES = [
    *("", " ", "null", "7", "[]", '[{"location_id": 7}]'),
    *('{"location_id": 7', '{"location_id": 7} x', "{'a': 1}"),
]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate rows for all ten input tables, keyed by table name."""
    rng = random.Random(seed)
    pick = rng.choice

    def make_list(factory, max_size: int):
        return (
            None
            if rng.random() < 0.1
            else [factory() for _ in range(rng.randint(0, max_size))]
        )

    def make_map(keys: list[str], factory):
        return (
            None
            if rng.random() < 0.1
            else {key: factory() for key in keys if rng.random() < 0.6}
        )

    def make_raw_timestamp() -> str | None:
        timestamp = make_timestamp(
            pick([1, 1, 2, 4, 5]), pick([0, 22, 23]), pick([0, 30])
        )
        local_iso = (timestamp + timedelta(hours=2)).isoformat()
        variants = [
            f"{timestamp.isoformat()}Z",
            f" {timestamp}.000 ",
            f"{local_iso}+02:00",
            f"{local_iso[:-3]}+0200",
        ]
        variants.append(str(timestamp.date()))
        return pick(
            [*variants, *variants, None, "", "2026-02-30", "2026", "05/09/2026 10:00"]
        )

    def make_service() -> dict | None:
        text_fields = {
            "name": pick(TEXTS),
            "description": pick(TEXTS[:3]),
            "icon_svg_slug": pick(TEXTS[:2]),
        }
        return pick([None, *[{"id": pick([None, 1, 1, 2, 3, 10]), **text_fields}] * 9])

    def make_schedule_entry() -> dict | None:
        return pick(
            [
                None,
                {"table": None},
                *[{"table": {"weekday": pick(TEXTS), "time": pick(HOURS[:5])}}] * 6,
            ]
        )

    def make_record() -> dict:
        text_columns = (
            "club_name",
            "address_second_line",
            "distance",
            "picture_url",
            "source_url",
        )
        tiers = ["smart", "black", "fit", "black_sin_permanencia", "Black", "gold"]
        promotion = {
            "id": pick(["1", "01", "2", "x", None]),
            "name": pick(TEXTS),
            "title": None,
            "kind": pick(TEXTS),
        }
        return {
            "location_id": pick(RAW_IDS),
            **{name: pick(TEXTS) for name in text_columns},
            **{
                name: pick([None, "", " ", f" {rng.randrange(400)}"])
                for name in ("permalink", "address_first_line")
            },
            "city_state": pick(CITIES),
            **{name: pick(NUMBERS) for name in ("latitude", "longitude")},
            **{
                name: pick(FLAGS) for name in ("opened", "franchise", "sales_available")
            },
            "prices": make_map(
                tiers, lambda: pick([None, *[{"value": pick(NUMBERS)}] * 9])
            ),
            "plan_names": make_list(lambda: pick(TEXTS), 4),
            "schedules": make_map(
                ["Lun", "lun", "SÁB", "Sab", "Dom ", "Mie"],
                lambda: make_list(make_schedule_entry, 3),
            ),
            **{
                name: make_list(make_service, 5)
                for name in ("facilities", "features", "activities")
            },
            "promotion": pick([None, promotion, promotion]),
            "scraped_at": make_raw_timestamp(),
        }

    def make_drifted_record() -> dict:
        schema_drifts = [
            *(
                {"prices": []},
                {"features": "[]"},
                {"plan_names": {"a": 1}},
                {"promotion": False},
                {"schedules": 3},
            ),
            *({"location_id": 7}, {"opened": True}, {"distance": [1]}),
            *({"área": {"a.b": [[1], {}]}}, {"[x": None}, {"": 1}),
        ]
        return {
            name: value for name, value in make_record().items() if rng.random() < 0.93
        } | pick([*schema_drifts, *[{}] * 9])

    def make_raw_json(indent: int | None = None) -> str:
        bad_line = pick(BAD_LINES)
        record_json = json.dumps(
            make_drifted_record(), ensure_ascii=pick([True, False]), indent=indent
        )
        return pick([bad_line, "{}", *[record_json] * 9])

    def make_api_location() -> dict:
        fields = make_drifted_record()
        position = {
            "latitude": pick([1.5, "4,6", None]),
            "longitude": fields.get("longitude"),
        }
        address = {"first_line": pick(TEXTS), "third_line": fields.get("city_state")}
        address["position"] = pick([position, None])
        fields |= {"id": fields.get("location_id"), "name": pick(TEXTS)}
        return fields | {"address": pick([address, address, None, 3])}

    def make_api_page(row_id: int) -> tuple:
        page_number = pick([1, 1, 2, 2, 3, 4, 5, 0])
        locations = [
            pick([None, 5, '{"id": 1}', *[make_api_location()] * 9])
            for _ in range(rng.randint(0, 3))
        ]
        body = json.dumps(
            {
                "locations": locations,
                "next_page": pick(
                    [*[page_number + 1] * 6, "2", 1, 4, 0, -1, None, 2.5]
                ),
            }
        )
        query = pick(
            [
                *[f"per_page=9&page={page_number}&page=8"] * 6,
                f"page=0{page_number}#top",
                "page=x&page=1",
                "x=1#&page=1",
            ]
        )
        payload = pick(
            [
                *[body] * 12,
                None,
                "<html>",
                '{"locations": 1, "next_page": 2}',
                body[:-1],
            ]
        )
        return (
            row_id,
            pick([1, 1, 1, *range(14)]),
            f"https://clubs.example/?{query}",
            make_timestamp(4, pick([22, 23])),
            payload,
        )

    def make_message_timestamp() -> datetime:
        seconds = pick(
            [
                0,
                0,
                29.999999,
                30,
                60,
                85,
                299,
                300,
                3590,
                3600,
                3615,
                rng.randrange(4000),
            ]
        )
        return make_timestamp(pick([1, 2, 4]), 23) + timedelta(seconds=seconds)

    def make_message_value() -> bytes | None:
        invalid_utf8 = '{"location_id": 7, "club_name": "é"}'.encode("latin-1")
        return pick(
            [None, invalid_utf8, *[make_raw_json(pick([None, 1])).encode()] * 12]
        )

    def make_club() -> dict:
        return {
            "location_id": pick(IDS),
            "city_state": pick(CITIES),
            **dict(zip(("latitude", "longitude"), pick(POSITIONS))),
            **{
                name: pick(TEXTS)
                for name in ("club_name", "promotion_name", "promotion_kind")
            },
            **{
                name: pick([True, True, False, None])
                for name in ("opened", "franchise", "sales_available")
            },
            **{
                f"price_{tier}": pick(PRICES)
                for tier in ("smart", "black", "fit", "black_no_commitment")
            },
            "promotion_id": pick([None, None, 1, 2]),
            "scraped_at": pick(
                [
                    None,
                    make_timestamp(1, 0),
                    make_timestamp(5, 23, 30),
                    make_timestamp(20),
                ]
            ),
        }

    def make_club_service() -> tuple:
        ids = pick([*IDS, 99]), pick([None, 1, 1, 1, 2, 2, 10, -4, rng.randrange(500)])
        return *ids, pick(TEXTS), pick(TEXTS[:2]), None

    def make_rows_with_duplicates(factory, count: int) -> list:
        rows = [factory() for _ in range(count)]
        return rows + rows[: count // 10]

    weekdays = ["Monday", "Friday", "Saturday", "Sunday", "monday", ""]
    return {
        "api_pages": [
            make_api_page(row_id) for row_id in rng.sample(range(-20, 500), 90)
        ],
        "topic_messages": [
            (offset, make_message_timestamp(), make_message_value())
            for offset in rng.sample(range(900), 200)
        ],
        "bronze_lines": [
            *(
                (line_id, pick(DAYS), pick(["a", "A", "", "b/c"]), make_raw_json())
                for line_id in rng.sample(range(900), 200)
            ),
            (-1, UNUSABLE_DAY, "a", ""),
        ],
        "bronze_records": [
            *(
                {"record_id": record_id, "ingest_date": pick(DAYS), **make_record()}
                for record_id in rng.sample(range(900), 300)
            ),
            {"record_id": -1, "ingest_date": UNUSABLE_DAY},
        ],
        "silver_clubs": make_rows_with_duplicates(make_club, 70),
        **{
            f"silver_{name}": make_rows_with_duplicates(make_club_service, 110)
            for name in ("facilities", "features", "activities")
        },
        "silver_club_plans": make_rows_with_duplicates(
            lambda: (pick([*IDS, 99]), pick(TEXTS)), 60
        ),
        "silver_schedules": make_rows_with_duplicates(
            lambda: (pick([*IDS, 99]), pick(weekdays), pick(TEXTS[:3]), pick(HOURS)),
            150,
        ),
    }
