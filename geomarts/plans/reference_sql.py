"""Reference SQL (DuckDB dialect) stating what the named jobs return.

Each constant is one query over the input tables registered as views under their names
(``geo_events``, ``city_list``, ``city_zones``, ``user_positions``). They are written for
clarity, not speed: nearest cities come from a full join of events and cities, and pairs from
a plain self-join. The tests run both engines on the same tables and compare.

Date-dependent defaults mirror the jobs: ``as_of`` is the midnight after the last arrival
day and a date range is the last 28 arrival days up to the last one.
"""

from __future__ import annotations

R_KM = "6371.0"
DECIMAL_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def _hav(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = (
        f"pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) * "
        f"pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    )
    return f"(2 * {R_KM} * asin(sqrt(CASE WHEN {a} > 1 THEN 1 ELSE {a} END)))"


def _planar(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return f"(111.0 * sqrt(pow({lat1} - {lat2}, 2) + pow({lon1} - {lon2}, 2)))"


def _parse(col: str) -> str:
    txt = f"replace({col}, ',', '.')"
    return f"CASE WHEN regexp_full_match({txt}, '{DECIMAL_RE}') THEN TRY_CAST({txt} AS DOUBLE) END"


LAST_DAY = "(SELECT max(date) FROM geo_events)"
AS_OF = "(SELECT CAST(max(date) + INTERVAL 1 DAY AS TIMESTAMP) FROM geo_events)"
RECENT_RANGE = f"date BETWEEN {LAST_DAY} - 27 AND {LAST_DAY}"


def _local(ts: str, tz: str) -> str:
    return f"timezone({tz}, ({ts}) AT TIME ZONE 'UTC')"


CITIES_CTE = f"""
cities_parsed AS (
    SELECT id AS city_id, city, lat AS raw_lat, lng AS raw_lng,
           {_parse('lat')} AS plat, {_parse('lng')} AS plng
    FROM city_list
),
cities_all AS (
    SELECT p.city_id, p.city, p.plat AS city_lat, p.plng AS city_lng, z.timezone AS city_timezone
    FROM cities_parsed p LEFT JOIN city_zones z ON z.city = p.city
    WHERE p.plat BETWEEN -90 AND 90 AND p.plng BETWEEN -180 AND 180
)"""


def _events_cte(where: str = "TRUE") -> str:
    return f"""
ev AS (
    SELECT event.message_id AS message_id, event.message_from AS message_from,
           event.message_to AS message_to, event.datetime AS datetime,
           event.subscription_channel AS subscription_channel,
           event.subscription_user AS subscription_user,
           event_type, lat, lon, date
    FROM geo_events WHERE {where}
)"""


def _nearest(name: str, source: str) -> str:
    """CTE ``name``: rows of ``source`` (with ``rid``, lat, lon) and their nearest city."""
    return f"""
{name} AS (
    SELECT s.*, c.city, c.city_id, c.city_timezone,
           {_hav('s.lat', 's.lon', 'c.city_lat', 'c.city_lng')} AS distance_km
    FROM {source} s, cities c
    QUALIFY row_number() OVER (PARTITION BY s.rid ORDER BY distance_km, c.city, c.city_id) = 1
)"""


LOCATED_MESSAGES_CTE = (
    """
msg_raw AS (
    SELECT row_number() OVER () AS rid, message_from AS user_id, message_id, datetime, date, lat, lon
    FROM ev
    WHERE event_type = 'message' AND message_from IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
),"""
    + _nearest("msg_near", "msg_raw")
    + """,
lm AS (
    SELECT user_id, message_id, datetime, date, lat, lon, city, city_timezone, distance_km
    FROM msg_near
    QUALIFY message_id IS NULL OR row_number() OVER (
        PARTITION BY user_id, message_id ORDER BY distance_km, datetime NULLS LAST, city, lat, lon) = 1
)"""
)

LOCATED_EVENTS_CTE = (
    LOCATED_MESSAGES_CTE
    + """,
oth_raw AS (
    SELECT row_number() OVER () AS rid, event_type,
           CASE WHEN event_type = 'subscription' THEN subscription_user END AS user_id,
           CASE WHEN event_type = 'reaction' THEN message_id END AS message_id,
           datetime, date, lat, lon
    FROM ev
    WHERE event_type IN ('reaction', 'subscription', 'registration') AND lat IS NOT NULL AND lon IS NOT NULL
),"""
    + _nearest("oth_near", "oth_raw")
    + """,
le AS (
    SELECT 'message' AS event_type, user_id, message_id, datetime, date,
           CAST(date_trunc('week', date) AS TIMESTAMP) AS week, lat, lon, city, city_timezone, distance_km
    FROM lm
    UNION ALL
    SELECT event_type, user_id, message_id, datetime, date,
           CAST(date_trunc('week', date) AS TIMESTAMP) AS week, lat, lon, city, city_timezone, distance_km
    FROM oth_near
)"""
)


def _with(*ctes: str, cities_where: str = "TRUE", events_where: str = "TRUE") -> str:
    base = [CITIES_CTE, f"\ncities AS (SELECT * FROM cities_all WHERE {cities_where})", _events_cte(events_where)]
    return "WITH " + ",".join(base + list(ctes))


USER_MART_SELECT = f"""
SELECT h.user_id, a.city AS act_city, h.city AS home_city,
       CAST(t.n AS BIGINT) AS travel_count, t.arr AS travel_array,
       {_local('a.datetime', 'a.city_timezone')} AS local_time
FROM (SELECT user_id, city FROM lm QUALIFY row_number() OVER (
          PARTITION BY user_id ORDER BY datetime ASC NULLS LAST, message_id ASC NULLS LAST, city ASC) = 1) h
JOIN (SELECT user_id, city, city_timezone, datetime FROM lm QUALIFY row_number() OVER (
          PARTITION BY user_id ORDER BY datetime DESC NULLS LAST, message_id DESC NULLS FIRST, city DESC) = 1) a
  USING (user_id)
JOIN (SELECT user_id, count(*) AS n,
             list(city ORDER BY datetime ASC NULLS LAST, message_id ASC NULLS LAST, city ASC) AS arr
      FROM lm GROUP BY user_id) t USING (user_id)
"""

ZONE_MART_SELECT = """
SELECT week, city AS zone_id,
       CAST(count_if(event_type = 'message') AS BIGINT) AS week_message,
       CAST(count_if(event_type = 'reaction') AS BIGINT) AS week_reaction,
       CAST(count_if(event_type = 'subscription') AS BIGINT) AS week_subscription,
       CAST(count_if(event_type = 'registration') AS BIGINT) AS week_user
FROM le GROUP BY week, city
"""

SUBS_CTE = """
subs AS (
    SELECT DISTINCT subscription_channel AS channel_id, subscription_user AS user_id FROM ev
    WHERE event_type = 'subscription' AND subscription_user IS NOT NULL AND subscription_channel IS NOT NULL
),
contacts AS (
    SELECT least(message_from, message_to) AS user_left, greatest(message_from, message_to) AS user_right,
           count(*) AS messages
    FROM ev
    WHERE event_type = 'message' AND message_from IS NOT NULL AND message_to IS NOT NULL
      AND message_from <> message_to
    GROUP BY 1, 2
),
co_pairs AS (
    SELECT a.channel_id, a.user_id AS user_left, b.user_id AS user_right
    FROM subs a JOIN subs b ON a.channel_id = b.channel_id AND a.user_id < b.user_id
),
pairs AS (
    SELECT user_left, user_right, count(*) AS shared_channels FROM co_pairs GROUP BY 1, 2
),
uncontacted AS (
    SELECT p.* FROM pairs p ANTI JOIN contacts c USING (user_left, user_right)
)"""

POS_CTE = """
pos AS (
    SELECT user_id, lat, lon, city AS zone_id, city_timezone, datetime FROM lm
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY datetime DESC NULLS LAST, message_id DESC NULLS FIRST, city DESC) = 1
)"""


def _friend_select(distance: str, pos: str = "pos") -> str:
    d = distance("l.lat", "l.lon", "r.lat", "r.lon")
    return f"""
SELECT u.user_left, u.user_right, {AS_OF} AS processed_dttm, l.zone_id,
       {_local(AS_OF, 'l.city_timezone')} AS local_time
FROM uncontacted u
JOIN {pos} l ON l.user_id = u.user_left
JOIN {pos} r ON r.user_id = u.user_right
WHERE {d} <= 1.0
"""


TABLE_POS_CTE = (
    """
tp_raw AS (
    SELECT row_number() OVER () AS rid, CAST(user_id AS BIGINT) AS user_id, lat, lon FROM user_positions
    WHERE lat IS NOT NULL AND lon IS NOT NULL
),"""
    + _nearest("tp_near", "tp_raw")
    + """,
tpos AS (SELECT user_id, lat, lon, city AS zone_id, city_timezone FROM tp_near)"""
)


FLAT_SELECT = """
SELECT message_id, message_from, message_to, datetime, subscription_channel, subscription_user,
       event_type, lat, lon, date FROM ev
"""

QUARANTINE_SELECT = """
SELECT * FROM (
  SELECT message_id, message_from, message_to, datetime, subscription_channel, subscription_user,
         event_type, lat, lon, date,
         CASE
           WHEN event_type IS NULL OR event_type NOT IN ('message', 'reaction', 'subscription', 'registration')
             THEN 'bad_type'
           WHEN lat IS NULL OR lon IS NULL OR lat NOT BETWEEN -90 AND 90 OR lon NOT BETWEEN -180 AND 180
             THEN 'no_position'
           WHEN datetime IS NULL THEN 'no_time'
           WHEN (event_type = 'message' AND message_from IS NULL)
             OR (event_type = 'subscription' AND (subscription_user IS NULL OR subscription_channel IS NULL))
             THEN 'no_user'
         END AS reason
  FROM ev) WHERE reason IS NOT NULL
"""


READ_CITIES_SQL = _with() + "\nSELECT city_id, city, city_lat, city_lng, city_timezone FROM cities"

VALIDATE_CITIES_SQL = (
    "WITH "
    + CITIES_CTE.strip()
    + """,
v AS (
    SELECT p.*, (p.plat BETWEEN -90 AND 90) AS lat_ok, (p.plng BETWEEN -180 AND 180) AS lng_ok,
           EXISTS (SELECT 1 FROM city_zones z WHERE z.city = p.city) AS has_zone
    FROM cities_parsed p
)
SELECT city_id, city, raw_lat, raw_lng,
  CASE WHEN lat_ok IS NOT TRUE THEN 'bad_lat'
       WHEN lng_ok IS NOT TRUE THEN 'bad_lng'
       WHEN NOT has_zone THEN 'no_timezone'
       WHEN (SELECT count(*) FROM v v2 WHERE v2.city = v.city AND v2.lat_ok AND v2.lng_ok) > 1 THEN 'duplicate_name'
  END AS reason
FROM v
WHERE lat_ok IS NOT TRUE OR lng_ok IS NOT TRUE OR NOT has_zone
   OR (SELECT count(*) FROM v v2 WHERE v2.city = v.city AND v2.lat_ok AND v2.lng_ok) > 1
"""
)

CITY_DISTANCE_MATRIX_SQL = (
    _with()
    + f"""
SELECT a.city_id AS from_city_id, a.city AS from_city, b.city_id AS to_city_id, b.city AS to_city,
       {_hav('a.city_lat', 'a.city_lng', 'b.city_lat', 'b.city_lng')} AS distance_km
FROM cities a JOIN cities b ON a.city_id <> b.city_id
"""
)

READ_EVENTS_SQL = _with() + FLAT_SELECT
READ_EVENTS_DAY_SQL = _with(events_where=f"date = {LAST_DAY}") + FLAT_SELECT

EVENTS_PROFILE_BY_DAY_SQL = (
    _with()
    + """
SELECT date, event_type, count(*) AS rows,
       count_if(lat IS NULL OR lon IS NULL) AS no_position,
       count_if(CASE WHEN event_type = 'message' THEN message_from IS NULL
                     WHEN event_type = 'subscription' THEN subscription_user IS NULL
                     ELSE FALSE END) AS no_user,
       count_if(datetime IS NOT NULL AND CAST(datetime AS DATE) < date) AS late,
       count_if(datetime IS NULL) AS null_time
FROM ev GROUP BY date, event_type
"""
)

LOCATED_MESSAGES_SQL = _with(LOCATED_MESSAGES_CTE) + "\nSELECT * FROM lm"
LOCATED_EVENTS_SQL = _with(LOCATED_EVENTS_CTE) + "\nSELECT * FROM le"

NEAREST_CITY_FOR_POSITIONS_SQL = (
    _with(TABLE_POS_CTE) + "\nSELECT user_id, city, city_timezone, distance_km FROM tp_near"
)

EVENT_LOCAL_TIME_SQL = (
    _with(LOCATED_EVENTS_CTE)
    + f"""
SELECT event_type, user_id, message_id, datetime, city, city_timezone,
       {_local('datetime', 'city_timezone')} AS local_time,
       CAST({_local('datetime', 'city_timezone')} AS DATE) AS local_date
FROM le
"""
)

EARLIEST_LOCATED_MESSAGES_SQL = (
    _with(LOCATED_MESSAGES_CTE)
    + """
SELECT row_number() OVER (ORDER BY datetime ASC NULLS LAST, message_id ASC NULLS LAST, user_id, city, lat, lon) AS rank,
       user_id, message_id, datetime, lat, lon, city
FROM lm
ORDER BY rank LIMIT 100
"""
)

USER_GEO_MART_SQL = _with(LOCATED_MESSAGES_CTE) + USER_MART_SELECT
USER_GEO_MART_FOR_DATES_SQL = _with(LOCATED_MESSAGES_CTE, events_where=RECENT_RANGE) + USER_MART_SELECT
USER_GEO_MART_FOR_CITIES_SQL = _with(LOCATED_MESSAGES_CTE, cities_where="city_timezone IS NOT NULL") + USER_MART_SELECT

USER_LATEST_CITY_SQL = (
    _with(LOCATED_MESSAGES_CTE)
    + f"""
SELECT user_id, city AS act_city, datetime, {_local('datetime', 'city_timezone')} AS local_time FROM lm
QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY datetime DESC NULLS LAST, message_id DESC NULLS FIRST, city DESC) = 1
"""
)

USER_HOME_CITY_SQL = (
    _with(LOCATED_MESSAGES_CTE)
    + """
SELECT user_id, city AS home_city, datetime AS first_seen FROM lm
QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY datetime ASC NULLS LAST, message_id ASC NULLS LAST, city ASC) = 1
"""
)

USER_TRAVEL_HISTORY_SQL = (
    _with(LOCATED_MESSAGES_CTE)
    + """
SELECT user_id, CAST(count(*) AS BIGINT) AS travel_count,
       list(city ORDER BY datetime ASC NULLS LAST, message_id ASC NULLS LAST, city ASC) AS travel_array
FROM lm GROUP BY user_id
"""
)

USER_TRAVEL_STEPS_SQL = (
    _with(LOCATED_MESSAGES_CTE)
    + """
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY datetime ASC NULLS LAST, message_id ASC NULLS LAST, city ASC) AS step,
       city
FROM lm
"""
)

USER_LAST_ZONE_SQL = (
    _with(LOCATED_MESSAGES_CTE)
    + """
SELECT user_id, city AS zone_id, city_timezone, date AS last_date FROM lm
QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY date DESC, datetime DESC NULLS LAST, message_id DESC NULLS LAST, city DESC) = 1
"""
)

LATEST_USER_POSITIONS_SQL = (
    _with(LOCATED_MESSAGES_CTE, POS_CTE) + "\nSELECT user_id, lat, lon, zone_id AS city, datetime FROM pos"
)

_MART = _with(LOCATED_MESSAGES_CTE, "\nmart AS (" + USER_MART_SELECT + ")")

TRAVELLING_USERS_SQL = (
    _MART
    + """
SELECT user_id, home_city, act_city, travel_count, CAST(len(list_distinct(travel_array)) AS BIGINT) AS distinct_cities
FROM mart WHERE act_city <> home_city
"""
)

CURRENT_USERS_PER_CITY_SQL = (
    _MART
    + """
SELECT act_city AS city, count(*) AS users, count_if(home_city = act_city) AS home_users,
       count(*) - count_if(home_city = act_city) AS visitors
FROM mart GROUP BY act_city
"""
)

HOME_TO_CURRENT_CITY_FLOWS_SQL = _MART + "\nSELECT home_city, act_city, count(*) AS users FROM mart GROUP BY 1, 2"

ZONE_GEO_MART_SQL = _with(LOCATED_EVENTS_CTE) + ZONE_MART_SELECT
ZONE_GEO_MART_FOR_DATES_SQL = _with(LOCATED_EVENTS_CTE, events_where=RECENT_RANGE) + ZONE_MART_SELECT
ZONE_GEO_MART_MESSAGES_ONLY_SQL = (
    _with(LOCATED_EVENTS_CTE) + ZONE_MART_SELECT.replace("FROM le GROUP", "FROM le WHERE event_type = 'message' GROUP")
)

WEEKLY_CITY_ACTIVITY_BY_LOCAL_WEEK_SQL = _with(LOCATED_EVENTS_CTE) + ZONE_MART_SELECT.replace(
    "SELECT week, city AS zone_id,",
    f"SELECT CAST(date_trunc('week', {_local('datetime', 'city_timezone')}) AS TIMESTAMP) AS week, city AS zone_id,",
).replace(
    "FROM le GROUP BY week, city",
    "FROM le WHERE datetime IS NOT NULL AND city_timezone IS NOT NULL GROUP BY 1, 2",
)

DISTINCT_SUBSCRIPTIONS_SQL = _with(SUBS_CTE) + "\nSELECT channel_id, user_id FROM subs"
CO_SUBSCRIBER_PAIRS_SQL = _with(SUBS_CTE) + "\nSELECT user_left, user_right, shared_channels FROM pairs"
CO_SUBSCRIBER_PAIRS_PER_CHANNEL_SQL = _with(SUBS_CTE) + "\nSELECT channel_id, user_left, user_right FROM co_pairs"
CONTACT_PAIRS_SQL = _with(SUBS_CTE) + "\nSELECT user_left, user_right, messages FROM contacts"
UNCONTACTED_CO_SUBSCRIBERS_SQL = _with(SUBS_CTE) + "\nSELECT user_left, user_right, shared_channels FROM uncontacted"

PAIR_POSITIONS_SQL = (
    _with(LOCATED_MESSAGES_CTE, POS_CTE, SUBS_CTE)
    + f"""
SELECT u.user_left, u.user_right, l.lat AS lat_left, l.lon AS lon_left, r.lat AS lat_right, r.lon AS lon_right,
       {_hav('l.lat', 'l.lon', 'r.lat', 'r.lon')} AS distance_km,
       {_planar('l.lat', 'l.lon', 'r.lat', 'r.lon')} AS planar_km
FROM uncontacted u JOIN pos l ON l.user_id = u.user_left JOIN pos r ON r.user_id = u.user_right
"""
)

_WITHIN = (
    _with(LOCATED_MESSAGES_CTE, POS_CTE, SUBS_CTE)
    + f""",
within AS (
    SELECT u.user_left, u.user_right, {_hav('l.lat', 'l.lon', 'r.lat', 'r.lon')} AS distance_km
    FROM uncontacted u JOIN pos l ON l.user_id = u.user_left JOIN pos r ON r.user_id = u.user_right
    WHERE {_hav('l.lat', 'l.lon', 'r.lat', 'r.lon')} <= 1.0
)"""
)

PAIRS_WITHIN_RADIUS_SQL = _WITHIN + "\nSELECT user_left, user_right, distance_km FROM within"

RECOMMENDATIONS_FOR_USER_SQL = (
    _WITHIN
    + """,
both_sides AS (
    SELECT user_left AS user_id, user_right AS partner, distance_km FROM within
    UNION ALL SELECT user_right, user_left, distance_km FROM within
)
SELECT user_id, count(*) AS friends,
       arg_min(partner, (distance_km, partner)) AS nearest_friend, min(distance_km) AS nearest_km
FROM both_sides GROUP BY user_id
"""
)

FRIEND_RECOMMENDATION_MART_SQL = _with(LOCATED_MESSAGES_CTE, POS_CTE, SUBS_CTE) + _friend_select(_hav)
FRIEND_RECOMMENDATION_MART_PLANAR_SQL = _with(LOCATED_MESSAGES_CTE, POS_CTE, SUBS_CTE) + _friend_select(_planar)
FRIEND_RECOMMENDATION_FROM_POSITIONS_SQL = _with(TABLE_POS_CTE, SUBS_CTE) + _friend_select(_hav, "tpos")

RECOMMENDATIONS_PER_ZONE_SQL = (
    _with(LOCATED_MESSAGES_CTE, POS_CTE, SUBS_CTE)
    + ",\nfm AS ("
    + _friend_select(_hav)
    + """)
SELECT zone_id, count(*) AS pairs,
       (SELECT count(DISTINCT u) FROM (SELECT user_left AS u FROM fm f2 WHERE f2.zone_id = fm.zone_id
                                       UNION SELECT user_right FROM fm f3 WHERE f3.zone_id = fm.zone_id)) AS users
FROM fm GROUP BY zone_id
"""
)

CONTACT_GRAPH_COMPONENTS_SQL = (
    "WITH RECURSIVE "
    + _with(SUBS_CTE)[len("WITH ") :]
    + """,
arcs AS (SELECT user_left AS a, user_right AS b FROM contacts UNION SELECT user_right, user_left FROM contacts),
reach(v, r) AS (
    SELECT a, a FROM arcs
    UNION
    SELECT reach.v, arcs.b FROM reach JOIN arcs ON reach.r = arcs.a
),
comp AS (SELECT v AS user_id, min(r) AS component FROM reach GROUP BY v)
SELECT user_id, component, count(*) OVER (PARTITION BY component) AS component_size FROM comp
"""
)

QUARANTINE_INVALID_EVENTS_SQL = _with() + QUARANTINE_SELECT
DEDUPE_EVENT_LOG_SQL = _with() + "\nSELECT DISTINCT * FROM (" + FLAT_SELECT + ")"

REFRESH_MARTS_SQL = (
    _with(LOCATED_EVENTS_CTE, POS_CTE, SUBS_CTE)
    + ",\nfm AS ("
    + _friend_select(_hav)
    + "),\num AS ("
    + USER_MART_SELECT
    + "),\nzm AS ("
    + ZONE_MART_SELECT
    + """)
SELECT 'user_geo_mart' AS mart, count(*) AS rows FROM um
UNION ALL SELECT 'zone_geo_mart', count(*) FROM zm
UNION ALL SELECT 'friend_recommendation_mart', count(*) FROM fm
"""
)

_ORDER = "PARTITION BY user_id ORDER BY datetime, message_id NULLS LAST, city, lat, lon"

DWELL_TIME_PER_CITY_SQL = (
    _with(LOCATED_MESSAGES_CTE)
    + f"""
SELECT user_id, city, sum(coalesce(epoch_us(next) - epoch_us(datetime), 0)) / 1e6 AS dwell_seconds
FROM (SELECT *, lead(datetime) OVER ({_ORDER}) AS next FROM lm WHERE datetime IS NOT NULL)
GROUP BY user_id, city
"""
)

IMPLAUSIBLE_MOVES_SQL = (
    _with(LOCATED_MESSAGES_CTE)
    + f""",
steps AS (
    SELECT *, lead(message_id) OVER w AS to_id, lead(datetime) OVER w AS to_time, lead(city) OVER w AS to_city,
           {_hav('lat', 'lon', 'lead(lat) OVER w', 'lead(lon) OVER w')} AS km
    FROM lm WHERE datetime IS NOT NULL WINDOW w AS ({_ORDER})
),
moves AS (SELECT *, (epoch_us(to_time) - epoch_us(datetime)) / 3.6e9 AS hours FROM steps WHERE to_city <> city)
SELECT user_id, message_id AS from_message_id, to_id AS to_message_id, datetime AS from_time, to_time,
       city AS from_city, to_city, km AS distance_km, CASE WHEN hours > 0 THEN km / hours END AS kmh
FROM moves WHERE hours = 0 OR km > 1000 * hours
"""
)

MESSAGE_FLOWS_BETWEEN_CITIES_SQL = (
    _with(LOCATED_MESSAGES_CTE.replace("message_from AS user_id,", "message_from AS user_id, message_to,")
          .replace("SELECT user_id, message_id, datetime", "SELECT user_id, message_to, message_id, datetime")
          .replace("city, lat, lon) = 1", "city, lat, lon, message_to NULLS LAST) = 1"))
    + """,
sent AS (SELECT row_number() OVER () AS sent_id, * FROM lm WHERE datetime IS NOT NULL AND message_to <> user_id),
placed AS (
    SELECT s.sent_id, s.user_id, s.city AS from_city, r.city AS to_city
    FROM sent s LEFT JOIN lm r ON r.user_id = s.message_to AND r.datetime <= s.datetime
    QUALIFY row_number() OVER (PARTITION BY s.sent_id
        ORDER BY r.datetime DESC NULLS LAST, r.message_id DESC NULLS FIRST, r.city DESC) = 1
)
SELECT from_city, to_city, count(*) AS messages, count(DISTINCT user_id) AS senders FROM placed GROUP BY 1, 2
"""
)

WEEKLY_RETENTION_PER_HOME_CITY_SQL = (
    _MART
    + """,
active AS (
    SELECT DISTINCT message_from AS user_id, home_city, CAST(date_trunc('week', date) AS TIMESTAMP) AS week
    FROM ev JOIN mart ON mart.user_id = message_from
    WHERE event_type = 'message' AND message_from IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
),
starts AS (SELECT user_id, home_city, min(week) AS cohort_week FROM active GROUP BY ALL),
sizes AS (SELECT home_city, cohort_week, count(*) AS cohort_users FROM starts GROUP BY ALL)
SELECT home_city, cohort_week, date_diff('day', cohort_week, week) // 7 AS weeks_after, cohort_users,
       count(*) AS active_users, count(*) / cohort_users AS retention
FROM active JOIN starts USING (user_id, home_city) JOIN sizes USING (home_city, cohort_week)
GROUP BY 1, 2, 3, 4
"""
)

WEEKLY_NEW_USERS_PER_ZONE_SQL = (
    _with(LOCATED_EVENTS_CTE)
    + """,
firsts AS (
    SELECT CAST(date_trunc('week', date) AS TIMESTAMP) AS week, city AS zone_id FROM lm
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY datetime NULLS LAST, message_id NULLS LAST, city, date) = 1
),
counted AS (
    SELECT week, zone_id, 1 AS a, 0 AS b FROM firsts
    UNION ALL SELECT week, city, 0, 1 FROM le WHERE event_type = 'registration'
)
SELECT week, zone_id, CAST(sum(a) AS BIGINT) AS new_users, CAST(sum(b) AS BIGINT) AS registrations FROM counted GROUP BY 1, 2
"""
)

REACTION_REACH_PER_CITY_SQL = (
    _with(LOCATED_EVENTS_CTE)
    + f""",
numbered AS (SELECT row_number() OVER () AS nr, * FROM lm),
matched AS (
    SELECT m.nr, m.city, r.city AS from_city, {_hav('m.lat', 'm.lon', 'r.lat', 'r.lon')} AS km, r.message_id
    FROM numbered m LEFT JOIN (SELECT * FROM le WHERE event_type = 'reaction') r ON r.message_id = m.message_id
)
SELECT city, count(DISTINCT nr) AS messages, count(DISTINCT CASE WHEN message_id IS NOT NULL THEN nr END) AS reacted_messages,
       count(message_id) AS reactions, CAST(count_if(from_city <> city) AS BIGINT) AS away_reactions,
       avg(CASE WHEN message_id IS NOT NULL THEN km END) AS avg_distance_km
FROM matched GROUP BY city
"""
)

CHANNEL_GEO_SPREAD_SQL = (
    _with(LOCATED_MESSAGES_CTE, POS_CTE, SUBS_CTE)
    + """,
by_city AS (SELECT channel_id, zone_id, count(*) AS n FROM subs LEFT JOIN pos USING (user_id) GROUP BY 1, 2)
SELECT channel_id, CAST(sum(n) AS BIGINT) AS members,
       CAST(coalesce(sum(n) FILTER (zone_id IS NOT NULL), 0) AS BIGINT) AS located_members, count(zone_id) AS cities,
       max(n) FILTER (zone_id IS NOT NULL) / sum(n) FILTER (zone_id IS NOT NULL) AS top_city_share
FROM by_city GROUP BY channel_id
"""
)

ZONE_PAIR_DISTANCE_HISTOGRAM_SQL = (
    _WITHIN
    + """,
zoned AS (SELECT zone_id, distance_km * 1000 AS m FROM within JOIN pos ON user_id = user_left),
bins AS (SELECT zone_id, unnest([0, 250, 500, 750]) AS from_m FROM (SELECT DISTINCT zone_id FROM zoned))
SELECT b.zone_id, CAST(from_m AS BIGINT) AS from_m, CAST(from_m + 250 AS BIGINT) AS to_m, count(m) AS pairs
FROM bins b LEFT JOIN zoned z ON z.zone_id = b.zone_id AND (m > from_m OR from_m = 0) AND m <= from_m + 250
GROUP BY ALL
"""
)

BACKTEST_FRIEND_RECOMMENDATIONS_SQL = (
    _with(LOCATED_MESSAGES_CTE, POS_CTE, SUBS_CTE, events_where=f"date < {LAST_DAY} - 27")
    + f""",
fresh AS (
    SELECT DISTINCT least(event.message_from, event.message_to) AS user_left,
           greatest(event.message_from, event.message_to) AS user_right
    FROM geo_events
    WHERE date >= {LAST_DAY} - 27 AND event_type = 'message' AND event.message_from <> event.message_to
),
new AS (SELECT f.* FROM fresh f ANTI JOIN contacts USING (user_left, user_right)),
near AS (
    SELECT user_left, user_right FROM uncontacted JOIN pos l ON l.user_id = user_left JOIN pos r ON r.user_id = user_right
    WHERE {_hav('l.lat', 'l.lon', 'r.lat', 'r.lon')} <= 1.0
),
marked AS (
    SELECT zone_id, n.user_left IS NOT NULL AS r, w.user_left IS NOT NULL AS c
    FROM near n FULL JOIN new w ON w.user_left = n.user_left AND w.user_right = n.user_right
    JOIN pos ON user_id = coalesce(n.user_left, w.user_left)
)
SELECT zone_id, CAST(count_if(r) AS BIGINT) AS recommended, CAST(count_if(c) AS BIGINT) AS new_contacts,
       CAST(count_if(r AND c) AS BIGINT) AS contacted, count_if(r AND c) / nullif(count_if(r), 0) AS hit_rate,
       count_if(r AND c) / nullif(count_if(c), 0) AS coverage
FROM marked GROUP BY zone_id
"""
)


def by_query() -> dict[str, str]:
    """Reference SQL keyed by job name."""
    return {
        "read_cities": READ_CITIES_SQL,
        "validate_cities": VALIDATE_CITIES_SQL,
        "city_distance_matrix": CITY_DISTANCE_MATRIX_SQL,
        "read_events": READ_EVENTS_SQL,
        "read_events_day": READ_EVENTS_DAY_SQL,
        "events_profile_by_day": EVENTS_PROFILE_BY_DAY_SQL,
        "located_messages": LOCATED_MESSAGES_SQL,
        "located_events": LOCATED_EVENTS_SQL,
        "nearest_city_for_positions": NEAREST_CITY_FOR_POSITIONS_SQL,
        "event_local_time": EVENT_LOCAL_TIME_SQL,
        "earliest_located_messages": EARLIEST_LOCATED_MESSAGES_SQL,
        "repartition_located_messages": LOCATED_MESSAGES_SQL,
        "user_geo_mart": USER_GEO_MART_SQL,
        "user_geo_mart_for_dates": USER_GEO_MART_FOR_DATES_SQL,
        "user_geo_mart_for_cities": USER_GEO_MART_FOR_CITIES_SQL,
        "user_latest_city": USER_LATEST_CITY_SQL,
        "user_home_city": USER_HOME_CITY_SQL,
        "user_travel_history": USER_TRAVEL_HISTORY_SQL,
        "user_last_zone": USER_LAST_ZONE_SQL,
        "user_travel_steps": USER_TRAVEL_STEPS_SQL,
        "latest_user_positions": LATEST_USER_POSITIONS_SQL,
        "travelling_users": TRAVELLING_USERS_SQL,
        "current_users_per_city": CURRENT_USERS_PER_CITY_SQL,
        "home_to_current_city_flows": HOME_TO_CURRENT_CITY_FLOWS_SQL,
        "zone_geo_mart": ZONE_GEO_MART_SQL,
        "zone_geo_mart_messages_only": ZONE_GEO_MART_MESSAGES_ONLY_SQL,
        "zone_geo_mart_for_dates": ZONE_GEO_MART_FOR_DATES_SQL,
        "weekly_city_activity_by_local_week": WEEKLY_CITY_ACTIVITY_BY_LOCAL_WEEK_SQL,
        "distinct_subscriptions": DISTINCT_SUBSCRIPTIONS_SQL,
        "co_subscriber_pairs": CO_SUBSCRIBER_PAIRS_SQL,
        "co_subscriber_pairs_per_channel": CO_SUBSCRIBER_PAIRS_PER_CHANNEL_SQL,
        "contact_pairs": CONTACT_PAIRS_SQL,
        "uncontacted_co_subscribers": UNCONTACTED_CO_SUBSCRIBERS_SQL,
        "pair_positions": PAIR_POSITIONS_SQL,
        "pairs_within_radius": PAIRS_WITHIN_RADIUS_SQL,
        "recommendations_for_user": RECOMMENDATIONS_FOR_USER_SQL,
        "recommendations_per_zone": RECOMMENDATIONS_PER_ZONE_SQL,
        "contact_graph_components": CONTACT_GRAPH_COMPONENTS_SQL,
        "friend_recommendation_mart": FRIEND_RECOMMENDATION_MART_SQL,
        "friend_recommendation_mart_planar": FRIEND_RECOMMENDATION_MART_PLANAR_SQL,
        "friend_recommendation_from_positions": FRIEND_RECOMMENDATION_FROM_POSITIONS_SQL,
        "quarantine_invalid_events": QUARANTINE_INVALID_EVENTS_SQL,
        "compact_events_by_date": READ_EVENTS_SQL,
        "dedupe_event_log": DEDUPE_EVENT_LOG_SQL,
        "merge_user_mart_increment": USER_GEO_MART_SQL,
        "backfill_late_zone_weeks": ZONE_GEO_MART_SQL,
        "refresh_marts": REFRESH_MARTS_SQL,
        "dwell_time_per_city": DWELL_TIME_PER_CITY_SQL,
        "implausible_moves": IMPLAUSIBLE_MOVES_SQL,
        "message_flows_between_cities": MESSAGE_FLOWS_BETWEEN_CITIES_SQL,
        "weekly_retention_per_home_city": WEEKLY_RETENTION_PER_HOME_CITY_SQL,
        "weekly_new_users_per_zone": WEEKLY_NEW_USERS_PER_ZONE_SQL,
        "reaction_reach_per_city": REACTION_REACH_PER_CITY_SQL,
        "channel_geo_spread": CHANNEL_GEO_SPREAD_SQL,
        "zone_pair_distance_histogram": ZONE_PAIR_DISTANCE_HISTOGRAM_SQL,
        "backtest_friend_recommendations": BACKTEST_FRIEND_RECOMMENDATIONS_SQL,
    }
