"""DuckDB SQL equivalents of ``queries``, plus common table expressions shared with other packages."""

from venuelake.functions.duckdb_sql import (
    flag,
    instant,
    integer,
    json_object,
    local_date,
    number,
)
from venuelake.schemas import SERVICE_KINDS, SILVER_SCHEMAS, SILVER_KEYS

UNION = "\nUNION ALL "

DAY_NAMES = """MAP {'lun': 'Monday', 'mar': 'Tuesday', 'mie': 'Wednesday', 'jue': 'Thursday',
    'vie': 'Friday', 'sáb': 'Saturday', 'dom': 'Sunday'}"""

TYPED = f"""typed AS (
    SELECT ingest_date, {integer("location_id")} AS location_id, trim(club_name, ' ') AS club_name,
        trim(address_first_line, ' ') AS address_first_line, trim(address_second_line, ' ') AS address_second_line,
        trim(city_state, ' ') AS city_state, {number("latitude")} AS latitude, {number("longitude")} AS longitude,
        trim(distance, ' ') AS distance, {flag("opened")} AS opened, {flag("franchise")} AS franchise,
        {flag("sales_available")} AS sales_available,
        trim(permalink, ' ') AS permalink, trim(picture_url, ' ') AS picture_url,
        {number("prices['smart'].value")} AS price_smart, {number("prices['black'].value")} AS price_black,
        {number("prices['fit'].value")} AS price_fit,
        {number("prices['black_sin_permanencia'].value")} AS price_black_no_commitment,
        {integer("promotion.id")} AS promotion_id, promotion.name AS promotion_name,
        promotion.title AS promotion_title, promotion.kind AS promotion_kind,
        {instant("scraped_at")} AS scraped_at, trim(source_url, ' ') AS source_url,
        record_id, plan_names, schedules, facilities, features, activities
    FROM bronze_records)"""

DAILY = f"""{TYPED}, daily AS (
    FROM typed WHERE location_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ingest_date, location_id ORDER BY scraped_at DESC NULLS LAST, record_id DESC) = 1)"""

LATEST = f"""{TYPED}, latest AS (
    SELECT *, count(*) OVER (PARTITION BY location_id) AS records_seen FROM typed WHERE location_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY scraped_at DESC NULLS LAST, record_id DESC) = 1)"""

SERVICES = """services(service_kind, location_id, service_id, service_name, service_description, service_icon_slug) AS (
    SELECT 'activity', * FROM silver_activities
    UNION ALL SELECT 'facility', * FROM silver_facilities
    UNION ALL SELECT 'feature', * FROM silver_features)"""

LINES = f"lines AS MATERIALIZED (SELECT *, {json_object('line_text')} AS doc FROM bronze_lines)"

PAGES = f"fetched AS MATERIALIZED (SELECT *, {json_object('payload')} AS body FROM api_pages)"

LOCATIONS = f"""{PAGES}, locations AS MATERIALIZED (
    FROM (
        SELECT fetch_id, url, fetched_at, unnest(listed) AS doc, generate_subscripts(listed, 1) - 1 AS list_index
        FROM (SELECT *, json_extract(body, '$.locations[*]') AS listed FROM fetched))
    WHERE json_type(doc) = 'OBJECT')"""


def tiers(source: str) -> str:
    """Build a subquery that unpivots the four price columns of ``source`` into ``tier`` and ``price``."""
    return f"""(SELECT *, unnest(['smart', 'black', 'fit', 'black_no_commitment']) AS tier,
        unnest([price_smart, price_black, price_fit, price_black_no_commitment]) AS price FROM {source})"""


def field(path: str) -> str:
    """Build an expression that extracts ``path`` from the JSON column ``doc`` as a string."""
    return f"json_extract_string(doc, '$.{path}')"


def _distinct_count_sql(name: str, key: str = "v ->> 'id'") -> str:
    return (
        f"len(list_distinct(list_transform({field(f'{name}[*]')}, lambda v: [{key}])))"
    )


_HOURS = f"""list_distinct(flatten(list_transform(
    list_filter(coalesce(json_keys(doc, '$.schedules'), []), lambda k: map_contains({DAY_NAMES}, lower(k))),
    lambda k: list_transform(
        json_extract_string(json_extract(doc, '/schedules/' || k), '$[*]'),
        lambda e: [lower(k), json_extract_string(e, '$.table.time')]))))"""

CHILD_ROWS = f"""{_distinct_count_sql("facilities")} AS facility_rows, {_distinct_count_sql("features")} AS feature_rows,
    {_distinct_count_sql("activities")} AS activity_rows, {_distinct_count_sql("plan_names", "v")} AS plan_rows,
    len({_HOURS}) AS schedule_rows"""


def _entries(name: str, kind: str) -> str:
    size_sql = (
        f"len(json_keys(doc, '$.{name}'))"
        if kind == "OBJECT"
        else f"json_array_length(doc, '$.{name}')"
    )
    return f"(CASE WHEN json_type(doc, '$.{name}') = '{kind}' THEN {size_sql} END)::INT"


def _entry_count_or_zero_sql(name: str, kind: str) -> str:
    return f"CASE WHEN json_exists(doc, '$.{name}') THEN {_entries(name, kind)} ELSE 0 END AS n_{name}"


PUBLISH_PAGE_RECORDS = f"""WITH {LOCATIONS}
SELECT fetch_id, list_index::INT AS list_index, {field("id")} AS location_id, {field("name")} AS club_name,
    {field("address.first_line")} AS address_first_line, {field("address.second_line")} AS address_second_line,
    {field("address.third_line")} AS city_state, {number(field("address.position.latitude"))} AS latitude,
    {number(field("address.position.longitude"))} AS longitude, {field("promotion.name")} AS promotion_name,
    url AS source_url, fetched_at AS scraped_at,
    {_entry_count_or_zero_sql("prices", "OBJECT")}, {_entry_count_or_zero_sql("plan_names", "ARRAY")},
    {_entry_count_or_zero_sql("schedules", "OBJECT")}, {_entry_count_or_zero_sql("facilities", "ARRAY")},
    {_entry_count_or_zero_sql("features", "ARRAY")}, {_entry_count_or_zero_sql("activities", "ARRAY")}
FROM locations"""

UNREADABLE_PAGES = f"""WITH {PAGES}
SELECT fetch_id, crawl_id, url, fetched_at, CASE WHEN payload IS NULL THEN 'no_payload'
    WHEN body IS NULL THEN 'not_a_json_object' ELSE 'no_locations_list' END AS reason
FROM fetched WHERE json_type(body, '$.locations') IS DISTINCT FROM 'ARRAY'"""

READ_BRONZE_DAY = f"""WITH {LINES}
SELECT ingest_date, {field("location_id")} AS location_id, {field("club_name")} AS club_name,
    {field("city_state")} AS city_state, {field("opened")} AS opened, {field("scraped_at")} AS scraped_at,
    {field("promotion.name")} AS promotion_name,
    {_entries("plan_names", "ARRAY")} AS n_plan_names, {_entries("activities", "ARRAY")} AS n_activities
FROM lines WHERE doc IS NOT NULL AND ingest_date = DATE '2026-09-05'"""

BRONZE_TO_SILVER = f"""WITH {LINES}, keyed AS (
    SELECT *, {integer(field("location_id"))} AS location_id, {instant(field("scraped_at"))} AS scraped_at FROM lines)
SELECT ingest_date, location_id, scraped_at, trim({field("city_state")}, ' ') AS city_state,
    {number(field("prices.black.value"))} AS price_black, {CHILD_ROWS}
FROM keyed WHERE location_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ingest_date, location_id ORDER BY scraped_at DESC NULLS LAST, line_id DESC) = 1"""

DAILY_CLUBS = f"""WITH {DAILY}
SELECT * EXCLUDE (record_id, plan_names, schedules, facilities, features, activities) FROM daily"""

DAILY_CLUB_SERVICES = f"""WITH {DAILY}, lists AS (
    SELECT ingest_date, location_id, unnest(['facility', 'feature', 'activity']) AS service_kind,
        unnest([facilities, features, activities]) AS elements FROM daily)
SELECT ingest_date, location_id, service_kind, e.id AS service_id, e.name AS service_name,
    e.description AS service_description, e.icon_svg_slug AS service_icon_slug
FROM (SELECT *, unnest(elements) AS e, generate_subscripts(elements, 1) AS place FROM lists)
QUALIFY row_number() OVER (PARTITION BY ingest_date, location_id, service_kind, e.id ORDER BY place) = 1"""

DAILY_CLUB_PLANS = f"""WITH {DAILY}
SELECT DISTINCT ingest_date, location_id, unnest(plan_names) AS plan_name FROM daily"""

DAILY_SCHEDULES = f"""WITH {DAILY}, hours AS (
    SELECT ingest_date, location_id, {DAY_NAMES}[lower(entry.key)] AS day_name, unnest(entry.value) AS e
    FROM (SELECT *, unnest(map_entries(schedules)) AS entry FROM daily))
SELECT ingest_date, location_id, day_name, min(e."table".weekday) AS weekday_original, e."table".time AS opening_hours
FROM hours WHERE day_name IS NOT NULL GROUP BY ALL"""

LOAD_WAREHOUSE = UNION.join(
    f"""SELECT '{name.upper()}' AS table_name, '{",".join(schema.names).upper()}' AS column_names,
    count(*) AS source_rows, count(*) AS loaded_rows, count(DISTINCT location_id) AS loaded_locations
FROM silver_{name}"""
    for name, schema in SILVER_SCHEMAS.items()
)

BUILD_STAGING_VIEWS = UNION.join(
    f"""SELECT 'stg_{name}' AS view_name, '{column}' AS column_name, {index} AS column_index,
    count(*) AS row_count, count({column}) AS filled_rows FROM silver_{name}"""
    for name, schema in SILVER_SCHEMAS.items()
    for index, column in enumerate(schema.names, 1)
)

DIM_CLUB = "SELECT * EXCLUDE (distance, source_url) FROM silver_clubs"

FACT_SCHEDULE = "SELECT * EXCLUDE (weekday_original) FROM silver_schedules"

_MEMBERS = {
    kind: (f"silver_{name}", f"{kind}_id") for kind, name in SERVICE_KINDS.items()
}
_MEMBERS["plan"] = ("silver_club_plans", "plan_name")

GOLD = f"dim_club AS ({DIM_CLUB}), fact_schedule AS ({FACT_SCHEDULE}), " + ", ".join(
    f"""dim_{kind} AS (SELECT DISTINCT * EXCLUDE (location_id) FROM {table}),
    bridge_club_{kind} AS (SELECT DISTINCT location_id, {key} FROM {table})"""
    for kind, (table, key) in _MEMBERS.items()
)

BUILD_GOLD_MODEL = f"WITH {GOLD}\n" + UNION.join(
    f"""SELECT '{name}' AS relation_name, count(*) AS row_count, {column_count}::BIGINT AS column_count,
    count(DISTINCT {key}) AS key_values FROM {name}"""
    for name, column_count, key in (
        ("dim_club", 21, "location_id"),
        ("dim_plan", 1, "plan_name"),
        ("fact_schedule", 3, "location_id"),
        *((f"dim_{kind}", 4, f"{kind}_id") for kind in SERVICE_KINDS),
        *((f"bridge_club_{kind}", 2, "location_id") for kind in _MEMBERS),
    )
)

_KEYS = [
    ("dim_club", "location_id"),
    *((f"dim_{kind}", key) for kind, (_, key) in _MEMBERS.items()),
]
_LINKS = [
    ("fact_schedule", "location_id", "dim_club"),
    *((f"bridge_club_{kind}", "location_id", "dim_club") for kind in _MEMBERS),
    *(
        (f"bridge_club_{kind}", key, f"dim_{kind}")
        for kind, (_, key) in _MEMBERS.items()
    ),
]
_REQUIRED = [
    *_KEYS,
    *(fk[:2] for fk in _LINKS),
    ("fact_schedule", "day_name"),
    ("fact_schedule", "opening_hours"),
]
_FAILING_ROWS = [
    *(
        ("not_null", table, col, f"FROM {table} WHERE {col} IS NULL")
        for table, col in _REQUIRED
    ),
    *(
        (
            "unique",
            table,
            col,
            f"SELECT {col} FROM {table} GROUP BY {col} HAVING count({col}) > 1",
        )
        for table, col in _KEYS
    ),
    *(
        (
            "relationships",
            table,
            col,
            f"FROM {table} ANTI JOIN {parent} USING ({col}) WHERE {col} IS NOT NULL",
        )
        for table, col, parent in _LINKS
    ),
]

GOLD_TEST_SUITE = f"""WITH {GOLD}, report(test_name, relation_name, column_name, failures) AS (
{UNION.join(f"SELECT '{kind}', '{table}', '{col}', count(*) FROM ({query})" for kind, table, col, query in _FAILING_ROWS)})
SELECT *, failures = 0 AS passed FROM report"""

GOLD_DIMENSIONS = f"""WITH {SERVICES}
SELECT service_kind AS member_kind, service_id AS member_id, service_name AS member_name,
    service_description AS member_description, service_icon_slug AS member_icon_slug FROM services
UNION SELECT 'plan', NULL, plan_name, NULL, NULL FROM silver_club_plans"""

GOLD_BRIDGES = f"""WITH {SERVICES}
SELECT service_kind AS member_kind, location_id, service_id, NULL::VARCHAR AS plan_name FROM services
UNION SELECT 'plan', location_id, NULL, plan_name FROM silver_club_plans"""

CANONICAL_SERVICES = f"""WITH {SERVICES}, counted AS (
    SELECT * EXCLUDE (location_id), count(*) AS n FROM services WHERE service_id IS NOT NULL GROUP BY ALL)
SELECT * EXCLUDE (n), count(*) OVER w AS wordings, n AS agreeing_rows, (sum(n) OVER w)::BIGINT AS total_rows
FROM counted WINDOW w AS (PARTITION BY service_kind, service_id)
QUALIFY row_number() OVER (w ORDER BY n DESC, service_name, service_description, service_icon_slug) = 1"""

_OUTCOMES = UNION.join(
    f"""SELECT '{name}' AS dataset, CASE WHEN location_id IS NULL OR {key} IS NULL THEN 'null_key'
        WHEN row_number() OVER (PARTITION BY {", ".join(SILVER_SCHEMAS[name].names)}) > 1 THEN 'repeat'
        WHEN location_id NOT IN (FROM sound) THEN '{"conflict" if name == "clubs" else "orphan"}'
        ELSE 'kept' END AS outcome FROM silver_{name}"""
    for name, (*_, key) in SILVER_KEYS.items()
)

QUARANTINE_AND_PUBLISH = f"""WITH sound AS (
    SELECT location_id FROM (SELECT DISTINCT * FROM silver_clubs) GROUP BY ALL HAVING count(location_id) = 1)
SELECT dataset, outcome, count(*) AS row_count FROM ({_OUTCOMES}) GROUP BY ALL"""

# Silver has unique clubs and no orphans, so only null keys, null hours and conflicting service text can fail a test.
DAILY_RUN = f"""WITH {LOCATIONS},
records AS (SELECT *, {local_date("fetched_at")} AS run_date, {integer(field("id"))} AS id FROM locations),
clubs AS (
    FROM records WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_date, id ORDER BY fetched_at DESC, fetch_id DESC, list_index DESC) = 1),
hours AS (SELECT run_date, unnest({_HOURS}) AS slot FROM clubs),
elements AS ({UNION.join(
    f"SELECT run_date, '{name}' AS kind, unnest({field(f'{name}[*]')}) AS e FROM clubs"
    for name in SERVICE_KINDS.values()
)}),
failed(run_date, test) AS (
    SELECT run_date, kind || unnest([' dimension', ' bridge']) FROM elements WHERE (e ->> 'id') IS NULL
    UNION SELECT run_date, kind FROM elements WHERE (e ->> 'id') IS NOT NULL GROUP BY run_date, kind, e ->> 'id'
        HAVING count(DISTINCT [e ->> 'name', e ->> 'description', e ->> 'icon_svg_slug']) > 1
    UNION SELECT run_date, unnest(['plan dimension', 'plan bridge'])
        FROM (SELECT run_date, unnest({field("plan_names[*]")}) AS plan FROM clubs) WHERE plan IS NULL
    UNION SELECT run_date, 'hours' FROM hours WHERE slot[2] IS NULL),
days AS (
    SELECT *, (SELECT count(*) FROM records r WHERE r.run_date = d.run_date) AS records,
        (SELECT count(*) FROM clubs c WHERE c.run_date = d.run_date) AS clubs,
        (SELECT count(DISTINCT trim({field("address.third_line")}, ' ')) FROM clubs c
            WHERE c.run_date = d.run_date) AS cities,
        (SELECT count(*) FROM hours h WHERE h.run_date = d.run_date) AS schedule_rows,
        (SELECT count(*) FROM failed f WHERE f.run_date = d.run_date) AS failed_tests
    FROM (SELECT {local_date("fetched_at")} AS run_date, count(*) AS pages FROM api_pages GROUP BY ALL) d)
SELECT *, clubs > 0 AND failed_tests = 0 AS published,
    max(run_date) FILTER (clubs > 0 AND failed_tests = 0) OVER (ORDER BY run_date) AS serving_date
FROM days"""
