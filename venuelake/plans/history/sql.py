"""DuckDB SQL equivalents of ``queries``. Incremental loads are expressed as a single full rebuild."""

from venuelake.functions.duckdb_sql import local_date
from venuelake.plans.dashboard.sql import GEOGRAPHY_FIGURES
from venuelake.plans.lake.sql import DAILY, LATEST, SERVICES, TYPED, tiers

_DAYS = """days AS (
    SELECT ingest_date, lag(ingest_date) OVER (ORDER BY ingest_date) AS previous
    FROM bronze_records GROUP BY ingest_date)"""

_SERVICE_LISTS = """unnest(['activity', 'facility', 'feature']) AS service_kind,
    list_distinct(list_transform(coalesce(unnest([activities, facilities, features]), []), lambda e: e.id)) AS ids"""

KPI_TREND = f"""WITH {DAILY}
SELECT ingest_date, {GEOGRAPHY_FIGURES},
    avg(count(*)) OVER (ORDER BY ingest_date RANGE INTERVAL 6 DAYS PRECEDING) AS avg_clubs_7d
FROM (SELECT *, count(city_state) OVER (PARTITION BY ingest_date, city_state) AS city_clubs FROM daily)
GROUP BY ingest_date"""

NETWORK_CHURN = f"""WITH {TYPED}, {_DAYS},
clubs AS (SELECT list(DISTINCT ingest_date) AS seen FROM typed WHERE location_id IS NOT NULL GROUP BY location_id)
SELECT ingest_date, count(*) FILTER (today) AS clubs, count(*) FILTER (list_min(seen) = ingest_date) AS new_clubs,
    count(*) FILTER (today AND NOT before AND list_min(seen) < ingest_date) AS returned_clubs,
    count(*) FILTER (before AND NOT today) AS missing_clubs, count(*) FILTER (list_max(seen) = previous) AS gone_clubs
FROM (SELECT *, list_contains(seen, ingest_date) AS today, list_contains(seen, previous) AS before
    FROM days LEFT JOIN clubs ON list_min(seen) <= ingest_date)
GROUP BY ALL"""

PRICE_INDEX = f"""WITH {DAILY}, {_DAYS}, priced AS (FROM {tiers("daily")} WHERE price > 0),
ratios AS (
    SELECT n.ingest_date, n.tier, n.price / o.price AS ratio FROM priced n JOIN days USING (ingest_date)
    JOIN priced o ON o.ingest_date = previous AND o.location_id = n.location_id AND o.tier = n.tier
    UNION ALL SELECT ingest_date, unnest(['smart', 'black', 'fit', 'black_no_commitment']), NULL FROM days)
SELECT *, 100 * product(daily_factor) OVER (PARTITION BY tier ORDER BY ingest_date) AS index_value
FROM (SELECT ingest_date, tier, count(ratio) AS matched_clubs, coalesce(geomean(ratio), 1) AS daily_factor
    FROM ratios GROUP BY ALL)"""

PRICE_CHANGES = f"""WITH {DAILY}
SELECT location_id, tier, ingest_date, lag(ingest_date) OVER w AS previous_date, lag(price) OVER w AS old_price,
    price AS new_price, price / nullif(old_price, 0) AS change_ratio
FROM {tiers("daily")} WHERE price IS NOT NULL
WINDOW w AS (PARTITION BY location_id, tier ORDER BY ingest_date) QUALIFY price <> old_price"""

PROMOTION_RUNS = f"""WITH {DAILY}, islands AS (
    SELECT *, max(ingest_date) OVER (PARTITION BY location_id) AS last_seen,
        row_number() OVER (PARTITION BY location_id ORDER BY ingest_date)
        - row_number() OVER (PARTITION BY location_id, promotion_id ORDER BY ingest_date) AS island FROM daily)
SELECT location_id, promotion_id, min(ingest_date) AS first_date, max(ingest_date) AS last_date,
    count(*) AS days_seen, max(ingest_date) = max(last_seen) AS ongoing
FROM islands WHERE promotion_id IS NOT NULL GROUP BY location_id, promotion_id, island"""

SERVICE_CHANGES = f"""WITH {DAILY}, compared AS (
    SELECT *, lag(ids) OVER w AS old_ids, lag(ingest_date) OVER w AS previous_date
    FROM (SELECT ingest_date, location_id, {_SERVICE_LISTS} FROM daily)
    WINDOW w AS (PARTITION BY location_id, service_kind ORDER BY ingest_date))
SELECT ingest_date, location_id, service_kind, service_id,
    if(list_contains(ids, service_id), 'added', 'removed') AS change_kind, previous_date
FROM (SELECT *, unnest(list_distinct(ids || old_ids)) AS service_id FROM compared WHERE previous_date IS NOT NULL)
WHERE list_contains(ids, service_id) <> list_contains(old_ids, service_id)"""

SNAPSHOTS_AS_OF = f"""WITH {TYPED}, {_DAYS}
SELECT d.ingest_date AS as_of_date, location_id, record_id, scraped_at, city_state, price_black,
    (d.ingest_date - max(t.ingest_date) OVER w)::INT AS days_unseen
FROM days d JOIN typed t ON t.ingest_date <= d.ingest_date WHERE location_id IS NOT NULL
WINDOW w AS (PARTITION BY d.ingest_date, location_id)
QUALIFY row_number() OVER (w ORDER BY scraped_at DESC NULLS LAST, record_id DESC) = 1"""

_TRACKED = """club_name, city_state, sales_available, promotion_id,
    price_smart, price_black, price_fit, price_black_no_commitment"""

CLUB_HISTORY = f"""WITH {DAILY}, starts AS (
    FROM daily
    QUALIFY ({_TRACKED}) IS DISTINCT FROM lag(({_TRACKED})) OVER (PARTITION BY location_id ORDER BY ingest_date))
SELECT location_id, (row_number() OVER w)::INT AS version_number, ingest_date AS valid_from,
    lead(ingest_date) OVER w AS valid_to, {_TRACKED}
FROM starts WINDOW w AS (PARTITION BY location_id ORDER BY ingest_date)"""

UPSERT_CLUBS = f"""WITH {LATEST}, target AS (
    SELECT location_id, club_name, city_state, sales_available, price_black, scraped_at
    FROM silver_clubs WHERE location_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY scraped_at DESC NULLS LAST, club_name DESC NULLS LAST,
        city_state DESC NULLS LAST, sales_available DESC NULLS LAST, price_black DESC NULLS LAST) = 1),
changed AS (
    SELECT l.location_id, l.club_name, l.city_state, l.sales_available, l.price_black, l.scraped_at,
        if(t.location_id IS NULL, 'inserted', 'updated') AS outcome
    FROM latest l LEFT JOIN target t ON t.location_id = l.location_id
    WHERE t.location_id IS NULL OR l.scraped_at > coalesce(t.scraped_at, '-infinity'))
FROM changed UNION ALL SELECT *, 'kept' FROM target ANTI JOIN changed USING (location_id)"""

SYNC_CLUB_SERVICES = f"""WITH {LATEST}, {SERVICES}, refreshed AS (
    FROM latest l WHERE NOT EXISTS (FROM silver_clubs c WHERE c.location_id = l.location_id
        AND coalesce(c.scraped_at, '-infinity') >= coalesce(l.scraped_at, '-infinity'))),
earlier AS (
    SELECT DISTINCT location_id, service_kind, service_id FROM services
    WHERE location_id IS NOT NULL AND service_id IS NOT NULL),
later AS (
    FROM earlier ANTI JOIN refreshed USING (location_id)
    UNION SELECT location_id, service_kind, unnest(ids) FROM (SELECT location_id, {_SERVICE_LISTS} FROM refreshed))
SELECT *, 'kept' AS outcome FROM (FROM earlier INTERSECT FROM later)
UNION ALL SELECT *, 'deleted' FROM (FROM earlier EXCEPT FROM later)
UNION ALL SELECT *, 'inserted' FROM (FROM later EXCEPT FROM earlier)"""

RESTATE_LATE_DAYS = f"""WITH {TYPED}, dated AS (
    SELECT *, {local_date("scraped_at")} AS scrape_date, ingest_date > scrape_date AS late
    FROM typed WHERE location_id IS NOT NULL AND scraped_at IS NOT NULL),
filed AS (
    SELECT *, bool_and(late) OVER w AS only_late FROM dated WINDOW w AS (PARTITION BY scrape_date, location_id)
    QUALIFY row_number() OVER (w ORDER BY scraped_at DESC, ingest_date, record_id DESC) = 1)
SELECT scrape_date, count(*) AS clubs, count(*) FILTER (only_late) AS added_clubs,
    count(*) FILTER (late AND NOT only_late) AS replaced_clubs, max(ingest_date) AS settled_on
FROM filed GROUP BY ALL"""
