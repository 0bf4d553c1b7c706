"""DuckDB SQL equivalents of ``queries``, written for clarity: pairs and minutes are enumerated by brute force."""

from venuelake.functions.duckdb_sql import VALID_POSITION, distance_km
from venuelake.plans.lake.sql import CANONICAL_SERVICES, SERVICES, tiers

_CLUBS = """clubs AS (SELECT DISTINCT location_id FROM silver_clubs WHERE location_id IS NOT NULL),
cities AS (
    SELECT location_id, city_state, count(*) OVER (PARTITION BY city_state) AS city_clubs
    FROM silver_clubs WHERE location_id IS NOT NULL AND city_state IS NOT NULL GROUP BY location_id, city_state)"""

_ALL_CLUBS = "(SELECT nullif(count(*), 0) FROM clubs)"

_OFFERS = f"""{SERVICES}, {_CLUBS},
offers AS (
    SELECT DISTINCT location_id, service_kind, service_id, service_kind || ':' || service_id AS item
    FROM services JOIN clubs USING (location_id) WHERE service_id IS NOT NULL),
names AS (
    SELECT service_kind, service_id, service_name FROM services WHERE service_id IS NOT NULL
    GROUP BY service_kind, service_id, service_name
    QUALIFY row_number() OVER (
        PARTITION BY service_kind, service_id ORDER BY count(service_name) DESC, service_name) = 1)"""

DASHBOARD_OVERVIEW = """
SELECT count(*) AS total_clubs, count(DISTINCT city_state) AS cities_covered,
    (SELECT count(DISTINCT activity_id) FROM silver_activities) AS total_activities,
    (SELECT count(DISTINCT facility_id) FROM silver_facilities) AS total_facilities,
    (SELECT count(DISTINCT feature_id) FROM silver_features) AS total_features
FROM silver_clubs"""

GEOGRAPHY_FIGURES = """count(*) AS total_clubs, count(DISTINCT city_state) AS cities_covered,
    count(city_state) / nullif(count(DISTINCT city_state), 0) AS avg_clubs_per_city,
    nullif(max(city_clubs), 0) / count(*) AS top_city_share,
    avg((sales_available IS TRUE)::INT) AS sales_availability_rate"""

DASHBOARD_GEOGRAPHY = f"""SELECT {GEOGRAPHY_FIGURES}
FROM (SELECT *, count(city_state) OVER (PARTITION BY city_state) AS city_clubs FROM silver_clubs)"""

DASHBOARD_PLANS_PRICING = """
SELECT (SELECT count(*) FROM (SELECT DISTINCT plan_name FROM silver_club_plans)) AS total_plans,
    count(price_smart) AS clubs_with_smart_price, count(price_black) AS clubs_with_black_price,
    count(price_fit) AS clubs_with_fit_price,
    (SELECT count(*) FROM silver_clubs ANTI JOIN silver_club_plans USING (location_id)) AS clubs_without_plans
FROM silver_clubs"""

CLUB_DETAIL = """
SELECT location_id, club_name, city_state, sales_available, activities, facilities, features,
    activities + facilities + features AS services, plans, scheduled_days
FROM (SELECT *,
    (SELECT count(DISTINCT activity_id) FROM silver_activities s WHERE s.location_id = c.location_id) AS activities,
    (SELECT count(DISTINCT facility_id) FROM silver_facilities s WHERE s.location_id = c.location_id) AS facilities,
    (SELECT count(DISTINCT feature_id) FROM silver_features s WHERE s.location_id = c.location_id) AS features,
    (SELECT count(DISTINCT day_name) FROM silver_schedules s WHERE s.location_id = c.location_id) AS scheduled_days,
    coalesce((SELECT string_agg(DISTINCT plan_name, '|' ORDER BY plan_name) FROM silver_club_plans s
        WHERE s.location_id = c.location_id), '') AS plans
    FROM silver_clubs c)"""

DASHBOARD_SERVICES = f"""
SELECT avg(activities) AS avg_activities_per_club, avg(facilities) AS avg_facilities_per_club,
    avg(features) AS avg_features_per_club, avg(services) AS avg_services_per_club,
    avg((scheduled_days > 0)::INT) AS schedule_coverage
FROM ({CLUB_DETAIL})"""

DASHBOARD_FILTER_TOTALS = """
SELECT grouping(city_state) = 0 AS by_city, grouping(franchise) = 0 AS by_franchise, grouping(plan_name) = 0 AS by_plan,
    city_state, franchise, plan_name, count(DISTINCT c.location_id) AS clubs,
    count(DISTINCT c.location_id) FILTER (sales_available) AS clubs_on_sale
FROM silver_clubs c LEFT JOIN silver_club_plans p ON p.location_id = c.location_id AND plan_name IS NOT NULL
WHERE c.location_id IS NOT NULL GROUP BY CUBE (city_state, franchise, plan_name) HAVING count(*) > 0"""

CITY_DISTRIBUTION = """
SELECT city_state, count(*) AS clubs, count(*) FILTER (sales_available) AS clubs_on_sale,
    count(*) / (SELECT count(*) FROM silver_clubs) AS club_share, rank() OVER (ORDER BY count(*) DESC) AS city_rank
FROM silver_clubs WHERE city_state IS NOT NULL GROUP BY city_state"""

PLAN_DISTRIBUTION = f"""WITH {_CLUBS}, plans AS (
    SELECT *, count(DISTINCT plan_name) OVER (PARTITION BY location_id) AS offered
    FROM silver_club_plans WHERE plan_name IS NOT NULL)
SELECT plan_name, count(DISTINCT c.location_id) AS clubs, count(DISTINCT c.location_id) / {_ALL_CLUBS} AS club_share,
    count(DISTINCT city_state) AS cities, count(DISTINCT c.location_id) FILTER (offered = 1) AS sole_plan_clubs
FROM plans p LEFT JOIN silver_clubs c ON c.location_id = p.location_id GROUP BY plan_name"""

PRICE_BY_PLAN = f"""WITH lowest AS (
    SELECT plan_name, tier, location_id, min(price) AS price
    FROM {tiers("silver_clubs")} JOIN silver_club_plans USING (location_id)
    WHERE plan_name IS NOT NULL AND isfinite(price) AND price > 0 GROUP BY ALL)
SELECT plan_name, tier, count(*) AS clubs, min(price) AS min_price, avg(price) AS avg_price, max(price) AS max_price
FROM lowest GROUP BY ALL"""

PRICE_BY_CITY = f"""
SELECT city_state, tier, count(*) AS clubs, min(price) AS min_price, avg(price) AS avg_price,
    median(price) AS median_price, max(price) AS max_price, avg(price) / nullif(any_value(network), 0) AS network_ratio
FROM (SELECT *, avg(price) OVER (PARTITION BY tier) AS network FROM {tiers("silver_clubs")} WHERE isfinite(price))
GROUP BY ALL"""

CHEAPEST_CLUBS_BY_CITY = f"""WITH lowest AS (
    SELECT city_state, tier, location_id, min(price) AS price FROM {tiers("silver_clubs")}
    WHERE location_id IS NOT NULL AND city_state IS NOT NULL AND sales_available AND isfinite(price) AND price > 0
    GROUP BY ALL)
SELECT city_state, tier, row_number() OVER (w ORDER BY price, location_id)::INT AS place, location_id, price,
    price / avg(price) OVER w AS price_ratio
FROM lowest WINDOW w AS (PARTITION BY city_state, tier) QUALIFY place <= 3"""

PROMOTION_SUMMARY = """WITH priced AS (
    SELECT *, CASE WHEN isfinite(price_black) AND price_black > 0 THEN price_black END AS price FROM silver_clubs),
baselines AS (SELECT city_state, avg(price) AS baseline FROM priced WHERE promotion_id IS NULL GROUP BY ALL)
SELECT promotion_id, min(promotion_name) AS promotion_name, min(promotion_kind) AS promotion_kind, count(*) AS clubs,
    count(*) FILTER (sales_available) AS clubs_on_sale, count(DISTINCT city_state) AS cities,
    count(price / baseline) AS compared_clubs, avg(price / baseline) AS avg_price_ratio
FROM priced LEFT JOIN baselines USING (city_state) WHERE promotion_id IS NOT NULL GROUP BY ALL"""

CLUB_SERVICE_LISTING = f"""WITH {_OFFERS}, described AS (
    FROM silver_clubs QUALIFY row_number() OVER (
        PARTITION BY location_id ORDER BY scraped_at DESC, club_name DESC, city_state DESC) = 1)
SELECT location_id, club_name, city_state, service_kind, service_id, service_name, service_icon_slug
FROM offers JOIN described USING (location_id) JOIN ({CANONICAL_SERVICES}) USING (service_kind, service_id)"""

SERVICE_DISTRIBUTION = f"""WITH {_OFFERS}
SELECT service_kind, service_id, service_name, count(location_id) AS clubs,
    count(location_id) / {_ALL_CLUBS} AS club_share,
    rank() OVER (PARTITION BY service_kind ORDER BY count(location_id) DESC) AS service_rank
FROM names LEFT JOIN offers USING (service_kind, service_id) GROUP BY service_kind, service_id, service_name"""

SERVICE_COVERAGE_BY_CITY = f"""WITH {_OFFERS}
SELECT city_state, service_kind, service_id, service_name, count(*) AS clubs, city_clubs,
    count(*) / city_clubs AS coverage
FROM cities JOIN offers USING (location_id) JOIN names USING (service_kind, service_id)
GROUP BY city_state, service_kind, service_id, service_name, city_clubs"""

SERVICE_GAPS_BY_CITY = f"""WITH {_OFFERS}, common AS (
    SELECT service_kind, service_id, count(*) / {_ALL_CLUBS} AS network_share
    FROM offers GROUP BY service_kind, service_id HAVING 5 * count(*) >= {_ALL_CLUBS})
SELECT city_state, service_kind, service_id, city_clubs, network_share
FROM (
    SELECT *, unnest((SELECT list(c) FROM common c), recursive := true)
    FROM (SELECT city_state, city_clubs, list(item) AS items
        FROM cities LEFT JOIN offers USING (location_id) GROUP BY ALL))
WHERE NOT list_contains(items, service_kind || ':' || service_id)"""

SERVICE_AFFINITY = f"""WITH {_OFFERS}, counted AS (SELECT *, count(*) OVER (PARTITION BY item) AS n FROM offers)
SELECT a.item AS service_a, b.item AS service_b, count(*) AS clubs_both, count(*) / a.n AS confidence,
    count(*) / a.n / (b.n / {_ALL_CLUBS}) AS lift
FROM counted a JOIN counted b ON a.location_id = b.location_id AND a.item <> b.item GROUP BY a.item, b.item, a.n, b.n"""

SERVICE_BUNDLES = f"""WITH RECURSIVE {_OFFERS}, held(location_id, items) AS (
    SELECT location_id, [item] FROM offers
    UNION ALL
    SELECT location_id, grown FROM (
        SELECT h.location_id, list_append(items, item) AS grown
        FROM held h JOIN offers o ON o.location_id = h.location_id AND item > items[-1] WHERE len(items) < 5)
    QUALIFY 10 * count(*) OVER (PARTITION BY grown) >= {_ALL_CLUBS})
SELECT array_to_string(items, ',') AS bundle, len(items)::INT AS bundle_size, count(*) AS clubs,
    count(*) / {_ALL_CLUBS} AS club_share
FROM held WHERE len(items) >= 3 GROUP BY items"""

SCHEDULE_COVERAGE_BY_DAY = f"""WITH {_CLUBS}
SELECT day_name, count(DISTINCT location_id) AS clubs, count(DISTINCT location_id) / {_ALL_CLUBS} AS coverage
FROM silver_schedules JOIN clubs USING (location_id) GROUP BY day_name"""

_MINUTES = r"""split AS (
    SELECT location_id,
        list_position(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'],
            day_name) - 1 AS day,
        TRY_CAST(regexp_extract(opening_hours, '^ *(\d\d?):([0-5]\d) *- *(\d\d?):([0-5]\d) *$', ['a', 'b', 'c', 'd'])
            AS STRUCT(a INT, b INT, c INT, d INT)) AS t
    FROM silver_schedules WHERE location_id IS NOT NULL),
spans AS (
    SELECT location_id, day, 60 * t.a + t.b AS opens, 60 * t.c + t.d AS closes,
        coalesce(day >= 0 AND opens < 1440 AND closes <= 1440, false) AS readable FROM split),
minutes AS (
    SELECT DISTINCT location_id,
        (1440 * day + unnest(range(opens, closes + 1440 * (closes <= opens)::INT))) % 10080 AS m
    FROM spans WHERE readable)"""

WEEKLY_OPEN_MINUTES = f"""WITH {_MINUTES}
SELECT location_id, count(m) AS open_minutes, count(*) FILTER (m >= 7200) AS weekend_minutes, unreadable_rows
FROM (SELECT location_id, count(*) FILTER (NOT readable) AS unreadable_rows FROM spans GROUP BY ALL)
LEFT JOIN minutes USING (location_id) GROUP BY ALL"""

OPEN_CLUBS_BY_HOUR = f"""WITH {_MINUTES}, {_CLUBS}
SELECT city_state, dayname(DATE '2024-01-01' + (m // 1440)::INT) AS day_name, (m // 60 % 24)::INT AS hour_of_day,
    count(*) AS open_clubs, count(*) / city_clubs AS open_share
FROM minutes JOIN cities USING (location_id) WHERE m % 60 = 0 GROUP BY city_state, city_clubs, m"""

MAP_GRID = f"""
SELECT cells_per_degree, floor(latitude * cells_per_degree)::INT AS cell_y,
    floor(longitude * cells_per_degree)::INT AS cell_x, count(*) AS clubs,
    count(*) FILTER (sales_available) AS clubs_on_sale, avg(latitude) AS mean_latitude, avg(longitude) AS mean_longitude
FROM (SELECT *, unnest([1, 8, 64]) AS cells_per_degree FROM silver_clubs WHERE {VALID_POSITION}) GROUP BY ALL"""

_DISTANCES = f"""placed AS MATERIALIZED (
    SELECT location_id, latitude, longitude FROM silver_clubs WHERE location_id IS NOT NULL AND {VALID_POSITION}
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY latitude, longitude) = 1),
distances AS (
    SELECT a.location_id, b.location_id AS other, if(other IS NULL, NULL, {distance_km("a", "b")}) AS km
    FROM placed a LEFT JOIN placed b ON a.location_id <> b.location_id)"""

NEAREST_CLUB = f"""WITH {_DISTANCES}
SELECT location_id, first(other ORDER BY km, other) AS nearest_id, min(km) AS distance_km,
    count(*) FILTER (km <= 1) AS neighbours
FROM distances GROUP BY ALL"""

CLUB_MARKET_AREAS = f"""WITH RECURSIVE {_DISTANCES}, links AS MATERIALIZED (FROM distances WHERE km <= 1),
reach(club, location_id) AS (
    SELECT location_id, location_id FROM placed UNION SELECT club, other FROM reach JOIN links USING (location_id))
SELECT club AS location_id, min(location_id) AS area_id, count(*) AS area_clubs,
    avg(latitude) AS centre_latitude, avg(longitude) AS centre_longitude
FROM reach JOIN placed USING (location_id) GROUP BY club"""
