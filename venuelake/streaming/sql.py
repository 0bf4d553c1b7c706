"""DuckDB SQL equivalents of the streaming jobs in ``queries``, computing their final results in a single batch."""

from venuelake.functions.duckdb_sql import (
    instant,
    integer,
    json_object,
    local_date,
    number,
)
from venuelake.plans.lake.sql import CHILD_ROWS, LATEST, field, tiers
from venuelake.schemas import PRICE_TIERS

_MESSAGES = f"""parsed AS MATERIALIZED (
    SELECT *, {json_object("text")} AS doc FROM (SELECT *, try(decode(msg_value)) AS text FROM topic_messages)),
messages AS (
    SELECT *, {integer(field("location_id"))} AS location_id, {instant(field("scraped_at"))} AS scraped_at
    FROM parsed)"""

_VOLUME = "count(*) AS messages, coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS message_bytes"

DRAIN_TOPIC_TO_BRONZE = f"""WITH {_MESSAGES}
SELECT strftime({local_date("produced_at")}, 'year=%Y/month=%m/day=%d') AS folder, count(doc) AS landed,
    count(*) - count(doc) AS quarantined, count(DISTINCT {field("location_id")}) AS locations
FROM messages GROUP BY ALL"""

MESSAGE_LINEAGE = f"""WITH {_MESSAGES}, traced AS (
    SELECT *, {local_date("produced_at")} AS ingest_date, {CHILD_ROWS},
        (row_number() OVER (ORDER BY msg_offset) - 1) // greatest((count(*) OVER () + 3) // 4, 50) + 1 AS batch_number,
        if(location_id IS NULL, NULL, first(msg_offset) OVER latest_first) AS kept_offset
    FROM messages WINDOW latest_first AS (
        PARTITION BY {local_date("produced_at")}, location_id ORDER BY scraped_at DESC NULLS LAST, msg_offset DESC))
SELECT msg_offset, batch_number, ingest_date,
    CASE WHEN doc IS NULL THEN 'bad_message' WHEN location_id IS NULL THEN 'bad_id'
        WHEN msg_offset = kept_offset THEN 'kept' ELSE 'superseded' END AS outcome,
    location_id, kept_offset,
    if(outcome = 'kept', 1 + facility_rows + feature_rows + activity_rows + plan_rows + schedule_rows, 0) AS silver_rows
FROM traced"""

STREAM_LATEST_CLUBS = f"""WITH {LATEST}
SELECT location_id, record_id, scraped_at, club_name, city_state, sales_available, price_black, records_seen
FROM latest"""

STREAM_CITY_KPIS = f"""WITH {LATEST}
SELECT city_state, count(*) AS clubs, count(*) FILTER (sales_available) AS clubs_on_sale,
    avg(price_black) AS avg_price_black
FROM latest GROUP BY ALL"""

STREAM_DROP_REPLAYS = f"""WITH {_MESSAGES}
SELECT location_id, scraped_at, msg_offset, trim({field("club_name")}, ' ') AS club_name
FROM messages WHERE location_id IS NOT NULL AND scraped_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location_id, scraped_at ORDER BY msg_offset) = 1"""

STREAM_TOPIC_TO_SILVER = f"""WITH {_MESSAGES}
SELECT location_id, scraped_at, trim({field("city_state")}, ' ') AS city_state, {CHILD_ROWS}
FROM messages WHERE location_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY scraped_at DESC NULLS LAST, msg_offset DESC) = 1"""

STREAM_INGEST_WINDOWS = f"""WITH {_MESSAGES}
SELECT time_bucket(INTERVAL 5 MINUTES, produced_at) AS window_start, {_VOLUME},
    count(*) - count(doc) AS bad_messages, count(DISTINCT location_id) AS clubs
FROM messages GROUP BY ALL"""

STREAM_DRAIN_SESSIONS = f"""WITH gaps AS (
    SELECT *, produced_at - lag(produced_at) OVER (ORDER BY produced_at) >= INTERVAL 30 SECONDS AS opens
    FROM topic_messages)
SELECT min(produced_at) AS session_start, max(produced_at) AS session_end, {_VOLUME},
    min(msg_offset) AS min_offset, max(msg_offset) AS max_offset
FROM (SELECT *, count(*) FILTER (opens) OVER (ORDER BY produced_at) AS burst FROM gaps) GROUP BY burst"""

_PRICES = ", ".join(
    f"{number(field(f'prices.{key}.value'))} AS price_{tier}"
    for tier, key in PRICE_TIERS.items()
)

STREAM_PRICE_ALERTS = f"""WITH {_MESSAGES}, incoming AS (SELECT msg_offset, location_id, {_PRICES} FROM messages),
published AS (
    SELECT location_id, tier, max(price) AS published_price FROM {tiers("silver_clubs")}
    WHERE isfinite(price) AND price > 0 GROUP BY ALL)
SELECT msg_offset, location_id, tier, published_price, price AS new_price, price / published_price AS price_ratio
FROM {tiers("incoming")} JOIN published USING (location_id, tier)
WHERE 10 * abs(price - published_price) > published_price"""
