"""DuckDB SQL equivalents of ``queries``."""

from venuelake.functions.duckdb_sql import (
    VALID_POSITION,
    distance_km,
    flag,
    instant,
    integer,
    local_date,
    number,
)
from venuelake.plans.lake.sql import (
    DAILY,
    DAY_NAMES,
    GOLD,
    LINES,
    PAGES,
    TYPED,
    UNION,
    field,
    tiers,
)
from venuelake.schemas import (
    PRICE_TIERS,
    RAW_FIELDS,
    SERVICE_KINDS,
    SILVER_SCHEMAS,
    SILVER_KEYS,
)

PROFILE_BRONZE = f"""WITH {LINES},
ids AS (SELECT ingest_date, {field("location_id")} AS id, count(*) AS n FROM lines WHERE doc IS NOT NULL GROUP BY ALL),
names AS (SELECT DISTINCT ingest_date, unnest(json_keys(doc)) FROM lines)
SELECT ingest_date, count(doc) AS total_rows, count(*) - count(doc) AS bad_lines,
    (SELECT count(*) FROM names n WHERE n.ingest_date = l.ingest_date) AS total_columns,
    (SELECT count(*) FROM ids i WHERE i.ingest_date = l.ingest_date) AS unique_locations,
    (SELECT count(*) FROM ids i WHERE i.ingest_date = l.ingest_date AND n > 1) AS duplicated_ids,
    count(doc) - count({field("location_id")}) AS null_id_rows
FROM lines l GROUP BY ingest_date"""

SCHEMA_CHECK = f"""WITH {LINES},
days AS (SELECT ingest_date, count(*) AS records FROM lines WHERE doc IS NOT NULL GROUP BY ALL),
found AS (
    SELECT ingest_date, unnest(json_keys(doc)) AS field_name, unnest(json_type(doc, '$.*')) AS kind FROM lines
    UNION ALL SELECT ingest_date, unnest({list(RAW_FIELDS)}), NULL FROM days),
counted AS (
    SELECT ingest_date, field_name, field_name IN {tuple(RAW_FIELDS)} AS declared,
        count(kind) AS present, any_value(records) - count(kind) AS absent,
        count(*) FILTER (kind <> 'NULL' AND CASE
            WHEN field_name IN ('prices', 'schedules', 'promotion') THEN kind <> 'OBJECT'
            WHEN field_name IN ('plan_names', 'facilities', 'features', 'activities') THEN kind <> 'ARRAY'
            ELSE field_name IN {tuple(RAW_FIELDS)} AND kind IN ('OBJECT', 'ARRAY') END) AS wrong_shape
    FROM found JOIN days USING (ingest_date) GROUP BY ingest_date, field_name)
SELECT *, declared AND absent = 0 AND wrong_shape = 0 AS passed FROM counted"""

SCHEMA_DISCOVERY = f"""WITH RECURSIVE {LINES}, inside(line_id, ingest_date, json_path, value) AS (
    SELECT line_id, ingest_date, unnest(json_keys(doc)), unnest(json_extract(doc, '$.*')) FROM lines
    UNION ALL
    SELECT line_id, ingest_date, json_path || coalesce('.' || unnest(json_keys(value)), '[]'),
        unnest(json_extract(value, '$.*') || json_extract(value, '$[*]')) FROM inside)
SELECT json_path, CASE json_type(value) WHEN 'VARCHAR' THEN 'string' WHEN 'OBJECT' THEN 'object'
        WHEN 'ARRAY' THEN 'array' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_kind,
    count(*) AS occurrences, count(DISTINCT line_id) AS records,
    min(ingest_date) AS first_date, max(ingest_date) AS last_date
FROM inside GROUP BY ALL"""

REJECTED_BRONZE_LINES = f"""WITH {LINES}
SELECT * EXCLUDE (doc), if(doc IS NULL, 'not_a_json_object', 'unusable_location_id') AS reason
FROM lines WHERE {integer(field("location_id"))} IS NULL"""

DUPLICATE_LOCATION_IDS = """
SELECT ingest_date, location_id, count(*) AS records, count(DISTINCT scraped_at) AS scrape_times,
    min(record_id) AS first_record_id, max(record_id) AS last_record_id
FROM bronze_records GROUP BY ALL HAVING count(*) > 1"""

NULL_PROFILE = f"""WITH {DAILY}, fields AS (
    SELECT ingest_date, record_id IN (SELECT record_id FROM daily) AS kept, unnest({list(RAW_FIELDS)}) AS field_name,
        unnest([{", ".join(f"{name} IS NULL" for name in RAW_FIELDS)}]) AS missing FROM bronze_records)
SELECT ingest_date, field_name, count(*) AS raw_rows, count(*) FILTER (missing) AS raw_nulls,
    count(*) FILTER (kept) AS kept_rows, count(*) FILTER (kept AND missing) AS kept_nulls
FROM fields GROUP BY ALL"""

_READINGS = UNION.join(
    f"SELECT ingest_date, '{name}' AS field_name, {raw_expr} AS text, ({parse(raw_expr)}) IS NULL AS bad FROM bronze_records"
    for name, raw_expr, parse in (
        ("location_id", "location_id", integer),
        ("promotion_id", "promotion.id", integer),
        ("scraped_at", "scraped_at", instant),
        *((name, name, number) for name in ("latitude", "longitude")),
        *((name, name, flag) for name in ("opened", "franchise", "sales_available")),
        *(
            (f"price_{tier}", f"prices['{key}'].value", number)
            for tier, key in PRICE_TIERS.items()
        ),
    )
)

TYPE_FAILURE_REPORT = f"""
SELECT ingest_date, field_name, count(text) AS present, count(text) FILTER (bad) AS failures,
    min(text) FILTER (bad) AS example
FROM ({_READINGS}) GROUP BY ALL"""

UNMAPPED_NESTED_KEYS = f"""WITH found AS (
    SELECT ingest_date, location_id, 'prices' AS field_name, unnest(map_keys(prices)) AS nested_key FROM bronze_records
    UNION ALL SELECT ingest_date, location_id, 'schedules', unnest(map_keys(schedules)) FROM bronze_records)
SELECT field_name, nested_key, count(*) AS records, count(DISTINCT {integer("location_id")}) AS clubs,
    min(ingest_date) AS first_date, max(ingest_date) AS last_date
FROM found
WHERE NOT if(field_name = 'prices', nested_key IN ('smart', 'black', 'fit', 'black_sin_permanencia'),
    map_contains({DAY_NAMES}, lower(nested_key)))
GROUP BY ALL"""

INGEST_HEALTH = f"""WITH {TYPED}, marked AS (
    SELECT *, ingest_date - {local_date("scraped_at")} AS lag_days, location_id IS NOT NULL AND scraped_at IS NOT NULL
        AND row_number() OVER (PARTITION BY location_id, scraped_at ORDER BY record_id) > 1 AS replay FROM typed)
SELECT ingest_date, count(*) AS records, count(*) - lag(count(*)) OVER (ORDER BY ingest_date) AS volume_change,
    count(*) - count(location_id) AS bad_ids, count(*) - count(scraped_at) AS bad_times,
    count(*) FILTER (replay) AS replays, count(*) FILTER (lag_days > 0) AS late_records,
    max(lag_days)::INT AS max_lag_days
FROM marked GROUP BY ingest_date"""

VALIDATE_SILVER = UNION.join(
    f"""SELECT '{name}' AS dataset, coalesce(sum(n), 0)::BIGINT AS row_count,
    {len(SILVER_SCHEMAS[name])}::BIGINT AS column_count,
    count(*) FILTER (n > 1) AS duplicate_keys, coalesce(sum(n - 1), 0)::BIGINT AS surplus_rows,
    coalesce(sum(n) FILTER ({" OR ".join(f"{key} IS NULL" for key in keys)}), 0)::BIGINT AS null_key_rows,
    count(*) FILTER (n > 1) = 0 AS passed
FROM (SELECT {", ".join(keys)}, count(*) AS n FROM silver_{name} GROUP BY ALL)"""
    for name, keys in SILVER_KEYS.items()
)

SILVER_DUPLICATE_KEYS = """WITH keyed AS (
    SELECT 'clubs' AS dataset, location_id FROM silver_clubs
    UNION ALL BY NAME SELECT 'facilities' AS dataset, location_id, facility_id AS service_id FROM silver_facilities
    UNION ALL BY NAME SELECT 'features' AS dataset, location_id, feature_id AS service_id FROM silver_features
    UNION ALL BY NAME SELECT 'activities' AS dataset, location_id, activity_id AS service_id FROM silver_activities
    UNION ALL BY NAME SELECT 'club_plans' AS dataset, location_id, plan_name FROM silver_club_plans
    UNION ALL BY NAME SELECT 'schedules' AS dataset, location_id, day_name, opening_hours FROM silver_schedules)
SELECT *, count(*) AS row_count FROM keyed GROUP BY ALL HAVING count(*) > 1"""

SILVER_PREVIEWS = """WITH shown(dataset, places, location_id, label, detail) AS (
    SELECT 'clubs', 5, location_id, club_name, city_state FROM silver_clubs
    UNION ALL SELECT 'features', 5, location_id, feature_name, feature_description FROM silver_features
    UNION ALL SELECT 'activities', 5, location_id, activity_name, activity_description FROM silver_activities
    UNION ALL SELECT 'club_plans', 10, location_id, plan_name, NULL FROM silver_club_plans
    UNION ALL SELECT 'schedules', 10, location_id, day_name, opening_hours FROM silver_schedules)
SELECT dataset, row_number() OVER (PARTITION BY dataset ORDER BY location_id, label, detail)::INT AS place,
    location_id, label, detail
FROM shown QUALIFY place <= places"""

_REPEATED_KEYS = [
    f"SELECT 'unique', 'dim_{kind}', {key}, count(*) FROM dim_{kind} GROUP BY {key} HAVING count({key}) > 1"
    for kind, key in (
        ("club", "location_id"),
        *((kind, f"{kind}_id") for kind in SERVICE_KINDS),
    )
]
_ORPHANS = [
    f"""SELECT 'relationships', '{name}', location_id, count(*) FROM {name} ANTI JOIN dim_club USING (location_id)
    WHERE location_id IS NOT NULL GROUP BY location_id"""
    for name in (
        "fact_schedule",
        *(f"bridge_club_{kind}" for kind in (*SERVICE_KINDS, "plan")),
    )
]

FAILING_TEST_KEYS = f"""WITH {GOLD}
FROM ({UNION.join(_REPEATED_KEYS + _ORPHANS)}) failing(test_name, relation_name, key_value, row_count)"""

_PAGE_PARAMETER = """substr(list_filter(string_split(regexp_extract(url, '^[^?#]*[?]([^#]*)', 1), '&'),
    lambda parameter: split_part(parameter, '=', 1) = 'page')[1], 6)"""

CRAWL_PAGE_CHAINS = f"""WITH RECURSIVE {PAGES}, links AS (
    SELECT crawl_id, {integer(_PAGE_PARAMETER)} AS page, {integer("(body ->> 'next_page')")} AS next_page,
        CASE WHEN json_type(body, '$.locations') = 'ARRAY' THEN json_array_length(body, '$.locations') END AS listed
    FROM fetched WHERE page IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY crawl_id, page ORDER BY fetched_at DESC, fetch_id DESC) = 1),
walk AS (
    SELECT *, [page] AS visited FROM links WHERE page = 1
    UNION ALL
    SELECT l.*, list_append(w.visited, l.page)
    FROM walk w JOIN links l ON l.crawl_id = w.crawl_id AND l.page = w.next_page
    WHERE w.listed IS NOT NULL AND w.next_page > 0 AND NOT list_contains(w.visited, l.page)),
ends AS (
    SELECT *, sum(listed) OVER (PARTITION BY crawl_id) AS locations FROM walk
    QUALIFY row_number() OVER (PARTITION BY crawl_id ORDER BY len(visited) DESC) = 1)
SELECT crawl_id, CASE WHEN page IS NULL THEN 'missing_page' WHEN listed IS NULL THEN 'bad_page'
        WHEN coalesce(next_page, 0) <= 0 THEN 'complete' WHEN list_contains(visited, next_page) THEN 'loop'
        ELSE 'missing_page' END AS outcome,
    (SELECT count(*) FROM links l WHERE l.crawl_id = c.crawl_id) AS pages_fetched,
    coalesce(len(visited), 0) AS pages_reached, page AS last_page, coalesce(locations, 0)::BIGINT AS locations
FROM (SELECT DISTINCT crawl_id FROM api_pages) c LEFT JOIN ends USING (crawl_id)"""

CITY_SPELLING_VARIANTS = """WITH spellings AS (
    SELECT city_state,
        trim(regexp_replace(lower(strip_accents(city_state)), '[[:space:]]+', ' ', 'g'), ' ') AS city_key,
        count(*) AS clubs FROM silver_clubs GROUP BY city_state)
SELECT city_state, city_key, first(city_state) OVER (w ORDER BY clubs DESC, city_state) AS canonical_city,
    clubs, (sum(clubs) OVER w)::BIGINT AS city_clubs
FROM spellings WHERE city_key <> '' WINDOW w AS (PARTITION BY city_key)"""

PRICE_OUTLIERS = f"""
SELECT location_id, city_state, tier, price, median(price) OVER w AS median_price, price / median_price AS price_ratio
FROM {tiers("silver_clubs")} WHERE isfinite(price) AND city_state IS NOT NULL
WINDOW w AS (PARTITION BY city_state, tier)
QUALIFY count(*) OVER w >= 5 AND median_price > 0 AND (price > 2 * median_price OR price < median_price / 2)"""

MISPLACED_CLUBS = f"""WITH placed AS MATERIALIZED (FROM silver_clubs WHERE {VALID_POSITION}), centres AS (
    SELECT city_state, median(latitude) AS latitude, median(longitude) AS longitude
    FROM placed GROUP BY city_state HAVING count(*) >= 3)
SELECT location_id, city_state, 'far' AS problem, {distance_km("p", "c")} AS distance_km
FROM placed p JOIN centres c USING (city_state) WHERE distance_km > 250
UNION ALL
SELECT location_id, city_state, if(latitude IS NULL OR longitude IS NULL, 'missing', 'invalid'), NULL
FROM silver_clubs WHERE {VALID_POSITION} IS NOT TRUE"""

RELISTED_CLUB_IDENTITY = f"""WITH RECURSIVE {TYPED}, texts AS (
    SELECT location_id, [permalink] AS link FROM typed WHERE permalink <> ''
    UNION SELECT location_id, [address_first_line, city_state] FROM typed
    WHERE address_first_line <> '' AND city_state <> ''),
links AS (SELECT DISTINCT x.location_id AS a, y.location_id AS b FROM texts x JOIN texts y USING (link)),
reach(location_id, other) AS (
    SELECT location_id, location_id FROM typed WHERE location_id IS NOT NULL
    UNION SELECT location_id, b FROM reach JOIN links ON a = other WHERE b IS NOT NULL)
SELECT location_id, min(other) AS identity_id, count(*) AS identity_size FROM reach GROUP BY ALL"""
