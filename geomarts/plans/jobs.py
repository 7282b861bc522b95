"""Named jobs over a folder of input tables.

Every function here takes ``(spark, tables_dir)`` plus keyword parameters with defaults, reads
the tables of that folder and returns a DataFrame. They are the entry points a scheduler or
a notebook calls; the work itself lives in :mod:`geomarts.operators` and
:mod:`geomarts.plans.marts`.

Parameters that depend on the data default to values derived from it: ``as_of`` is the
midnight after the last arrival day, a date range is the last four weeks of arrival days and
a single day is the last arrival day.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.operators import history, locate, places, quality, ranking, reach, sampling, social, users, zones
from geomarts.operators.graph import connected_components
from geomarts.plans import marts
from geomarts.plans.tables import Tables
from geomarts.session import configure
from geomarts.session import work_dir
from geomarts.sources.cities import validate_cities as _validate_cities
from geomarts.sources.events import flatten_messages
from geomarts.sources.events import read_events_day as _read_events_day
from geomarts.sources.tables import write_table

RECENT_DAYS = 28


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    configure(spark)
    return Tables(spark, tables_dir)


def _recent_range(t: Tables, start, end):
    if start is not None and end is not None:
        return start, end
    _, hi = t.arrival_days()
    if hi is None:
        return _dt.date(1970, 1, 1), _dt.date(1970, 1, 1)
    end = end if end is not None else hi
    if isinstance(end, str):
        end = _dt.date.fromisoformat(end)
    start = start if start is not None else end - _dt.timedelta(days=RECENT_DAYS - 1)
    return start, end


# --- cities -----------------------------------------------------------------------------


def read_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid city points with decimal-comma coordinates parsed and time zones attached."""
    return _t(spark, tables_dir).cities()


def validate_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City rows that cannot be used, with the reason."""
    t = _t(spark, tables_dir)
    return _validate_cities(t.raw_cities(), t.zones())


def city_distance_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Great-circle distance between every ordered pair of distinct valid cities."""
    return locate.city_distance_matrix(_t(spark, tables_dir).cities())


# --- the event log ----------------------------------------------------------------------


def read_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole log with its declared schema, flattened."""
    return _t(spark, tables_dir).flat()


def read_events_day(spark: SparkSession, tables_dir: str, day=None) -> DataFrame:
    """One arrival day (default: the last) of the log, keeping ``date``."""
    t = _t(spark, tables_dir)
    if day is None:
        _, day = t.arrival_days()
        day = day or _dt.date(1970, 1, 1)
    return _read_events_day(spark, t.path("geo_events"), day)


def events_profile_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts and missing-value counts per arrival day and raw event type."""
    return quality.events_profile_by_day(_t(spark, tables_dir).flat())


# --- located events ---------------------------------------------------------------------


def located_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid messages with their nearest city, one row per distinct message."""
    t = _t(spark, tables_dir)
    return locate.located_messages(t.flat(), t.cities())


def located_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every counted event with its nearest city."""
    t = _t(spark, tables_dir)
    return locate.located_events(t.flat(), t.cities())


def nearest_city_for_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user position assigned to its nearest valid city."""
    t = _t(spark, tables_dir)
    return locate.nearest_city_for_positions(t.positions(), t.cities())


def event_local_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located events with their time in the nearest city's zone."""
    t = _t(spark, tables_dir)
    return locate.event_local_time(locate.located_events(t.flat(), t.cities()))


def sample_located_messages(spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A repeatable sample of located messages."""
    return sampling.repeatable_sample(located_messages(spark, tables_dir), fraction, seed, ["user_id", "message_id"])


def earliest_located_messages(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The first ``n`` located messages in time."""
    lm = located_messages(spark, tables_dir)
    order = [
        F.col("datetime").asc_nulls_last(),
        F.col("message_id").asc_nulls_last(),
        F.col("user_id").asc(),
        F.col("city").asc(),
        F.col("lat").asc(),
        F.col("lon").asc(),
    ]
    return sampling.earliest_rows(lm, n, order, ["user_id", "message_id", "datetime", "lat", "lon", "city"])


def repartition_located_messages(spark: SparkSession, tables_dir: str, n: int = 16) -> DataFrame:
    """Located messages spread over exactly ``n`` partitions."""
    return sampling.spread(located_messages(spark, tables_dir), n)


def _written(df: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    """Write a mart as the new copy of the table ``name`` in ``out_dir`` and read it back."""
    spark = df.sparkSession
    path = f"{(out_dir or work_dir(spark, 'marts', fresh=False)).rstrip('/')}/{name}"
    return spark.read.parquet(write_table(df, path))


# --- users ------------------------------------------------------------------------------


def _messages(spark, tables_dir, start=None, end=None, allow=None) -> DataFrame:
    t = _t(spark, tables_dir)
    return locate.located_messages(t.flat(start, end), t.cities(allow))


def user_geo_mart(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The user mart over every day and every valid city, written to ``out_dir``."""
    return _written(users.user_geo_mart(_messages(spark, tables_dir)), "user_geo_mart", out_dir)


def user_geo_mart_for_dates(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """The user mart over arrival days [start, end] (default: the last four weeks)."""
    start, end = _recent_range(_t(spark, tables_dir), start, end)
    return users.user_geo_mart(_messages(spark, tables_dir, start, end))


def user_geo_mart_for_cities(spark: SparkSession, tables_dir: str, cities: list[str] | None = None) -> DataFrame:
    """The user mart matched against an allow-list of city names.

    The default list is every valid city that has a time zone, so that every user's local
    time can be shown.
    """
    t = _t(spark, tables_dir)
    allowed = t.cities().where(F.col("city_timezone").isNotNull()) if cities is None else t.cities(cities)
    return users.user_geo_mart(locate.located_messages(t.flat(), allowed))


def user_latest_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return users.user_latest_city(_messages(spark, tables_dir))


def user_home_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return users.user_home_city(_messages(spark, tables_dir))


def user_travel_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return users.user_travel_history(_messages(spark, tables_dir))


def user_travel_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Travel history in long form ``(user_id, step, city)``, without a per-row size limit."""
    return history.travel_steps(_messages(spark, tables_dir))


def user_last_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return users.user_last_zone(_messages(spark, tables_dir))


def latest_user_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return users.latest_user_positions(_messages(spark, tables_dir)).drop("city_timezone")


def travelling_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return users.travelling_users(_messages(spark, tables_dir))


def current_users_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return users.current_users_per_city(user_geo_mart(spark, tables_dir))


def home_to_current_city_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return users.home_to_current_city_flows(user_geo_mart(spark, tables_dir))


def approx_travel_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return users.travel_count_quantiles(user_geo_mart(spark, tables_dir))


def frequent_places_per_user(spark: SparkSession, tables_dir: str, cell_km: float = 0.5, top: int = 3) -> DataFrame:
    """Each user's most visited places (grid clusters of message positions)."""
    return places.frequent_places(_messages(spark, tables_dir), cell_km, top)


def predict_next_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted city of each user's next message from city transitions."""
    return places.predict_next_city(_messages(spark, tables_dir))


# --- zones ------------------------------------------------------------------------------


def zone_geo_mart(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Counts of all event kinds per week and city, written to ``out_dir``."""
    t = _t(spark, tables_dir)
    return _written(marts.build_zone_mart(t.flat(), t.cities()), "zone_geo_mart", out_dir)


def zone_geo_mart_messages_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return marts.build_zone_mart(t.flat(), t.cities(), kinds=("message",))


def zone_geo_mart_for_dates(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    t = _t(spark, tables_dir)
    start, end = _recent_range(t, start, end)
    return marts.build_zone_mart(t.flat(start, end), t.cities())


def weekly_city_activity_by_local_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return zones.zone_week_counts_by_local_week(locate.located_events(t.flat(), t.cities()))


def approx_distinct_senders_per_zone_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return zones.approx_senders_per_zone_week(locate.located_events(t.flat(), t.cities(), kinds=("message",)))


def approx_zone_counts_from_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Zone counters estimated from a repeatable sample of the counted events."""
    t = _t(spark, tables_dir)
    ev = locate.located_events(t.flat(), t.cities())
    # Only messages have both ids, and these occur once.
    sample = sampling.repeatable_sample(ev, fraction, seed, ["user_id", "message_id"])
    return zones.scale_sampled_counts(zones.zone_week_counts(sample), fraction)


# --- social graph -----------------------------------------------------------------------


def distinct_subscriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return social.distinct_subscriptions(_t(spark, tables_dir).flat())


def co_subscriber_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return social.co_subscriber_pairs(social.distinct_subscriptions(_t(spark, tables_dir).flat()))


def co_subscriber_pairs_per_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return social.co_subscriber_pairs_per_channel(social.distinct_subscriptions(_t(spark, tables_dir).flat()))


def contact_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return social.contact_pairs(_t(spark, tables_dir).flat())


def uncontacted_co_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    flat = _t(spark, tables_dir).flat()
    return social.uncontacted_co_subscribers(social.distinct_subscriptions(flat), social.contact_pairs(flat))


def pair_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uncontacted co-subscribers with both latest positions and both distances."""
    t = _t(spark, tables_dir)
    flat = t.flat()
    pos = users.latest_user_positions(locate.located_messages(flat, t.cities()))
    return social.co_subscriber_pair_positions(social.distinct_subscriptions(flat), social.contact_pairs(flat), pos)


def pairs_within_radius(spark: SparkSession, tables_dir: str, radius_km: float = 1.0) -> DataFrame:
    """Uncontacted co-subscribers whose latest positions lie within ``radius_km``."""
    t = _t(spark, tables_dir)
    flat = t.flat()
    pos = marts.message_positions(locate.located_messages(flat, t.cities()))
    near = social.nearby_co_subscribers(social.distinct_subscriptions(flat), pos, radius_km)
    return social.uncontacted(near, social.contact_pairs(flat)).select("user_left", "user_right", "distance_km")


def recommendations_for_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return social.recommendations_for_user(pairs_within_radius(spark, tables_dir, 1.0))


def contact_graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of users linked by message contacts."""
    return connected_components(social.contact_pairs(_t(spark, tables_dir).flat()))


# --- friend mart ------------------------------------------------------------------------


def friend_recommendation_mart(
    spark: SparkSession, tables_dir: str, as_of=None, radius_km: float = 1.0, out_dir: str | None = None
) -> DataFrame:
    """Recommended friends within ``radius_km``, written to ``out_dir``."""
    t = _t(spark, tables_dir)
    as_of = as_of or t.default_as_of()
    mart = marts.build_friend_mart(t.flat(), t.cities(), as_of, radius_km, "haversine")
    return _written(mart, "friend_recommendation_mart", out_dir)


def friend_recommendation_mart_planar(spark: SparkSession, tables_dir: str, as_of=None, radius_km: float = 1.0) -> DataFrame:
    t = _t(spark, tables_dir)
    as_of = as_of or t.default_as_of()
    return marts.build_friend_mart(t.flat(), t.cities(), as_of, radius_km, "planar")


def friend_recommendation_from_positions(spark: SparkSession, tables_dir: str, as_of=None, radius_km: float = 1.0) -> DataFrame:
    """Friend recommendations with positions from the supplied last-known-position table."""
    t = _t(spark, tables_dir)
    as_of = as_of or t.default_as_of()
    positions = marts.table_positions(t.positions(), t.cities())
    return marts.build_friend_mart(t.flat(), t.cities(), as_of, radius_km, positions=positions)


def friend_recommendation_with_fallback_positions(
    spark: SparkSession, tables_dir: str, preferred_path: str | None = None, fallback: DataFrame | None = None, as_of=None
) -> DataFrame:
    """Friend recommendations from a preferred position table, or from ``fallback`` when the
    preferred one is missing or lacks a column. The source used is logged."""
    from geomarts.sources.positions import positions_with_fallback

    t = _t(spark, tables_dir)
    as_of = as_of or t.default_as_of()
    preferred_path = preferred_path or t.path("user_positions")
    pos, _used = positions_with_fallback(spark, preferred_path, fallback)
    positions = marts.table_positions(pos, t.cities())
    return marts.build_friend_mart(t.flat(), t.cities(), as_of, positions=positions)


def recommendations_per_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return social.recommendations_per_zone(friend_recommendation_mart(spark, tables_dir))


# --- movement and reach -------------------------------------------------------------------


def dwell_time_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each user stayed in each city, between consecutive messages."""
    return history.dwell_times(_messages(spark, tables_dir))


def implausible_moves(spark: SparkSession, tables_dir: str, max_kmh: float = 1000.0) -> DataFrame:
    """Changes of city faster than anyone can travel: wrong positions or shared accounts."""
    return history.implausible_moves(_messages(spark, tables_dir), max_kmh)


def message_flows_between_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages from each city to each other, with recipients where they were at the time."""
    t = _t(spark, tables_dir)
    return history.message_flows(locate.located_messages(t.flat(), t.cities(), "message_to"))


def weekly_retention_per_home_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the users who started in a week, how many are active in each later week."""
    flat = _t(spark, tables_dir).flat()
    return reach.weekly_retention(flatten_messages(flat), user_home_city(spark, tables_dir))


def weekly_new_users_per_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose first message falls in a week and zone, beside the registrations there."""
    t = _t(spark, tables_dir)
    registrations = locate.located_events(t.flat(), t.cities(), kinds=("registration",))
    return reach.weekly_new_users(_messages(spark, tables_dir), registrations)


def reaction_reach_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much reaction each city's messages get, and how much of it from elsewhere."""
    t = _t(spark, tables_dir)
    return reach.reaction_reach(_messages(spark, tables_dir), locate.located_events(t.flat(), t.cities(), kinds=("reaction",)))


def channel_geo_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel, how its members are spread over cities, to tell local channels from global ones."""
    return reach.channel_spread(distinct_subscriptions(spark, tables_dir), user_latest_city(spark, tables_dir))


def _near_pairs(flat: DataFrame, cities: DataFrame, radius_km: float = 1.0) -> DataFrame:
    """Recommended pairs with their distance_km and zone_id."""
    positions = marts.message_positions(locate.located_messages(flat, cities))
    near = social.nearby_co_subscribers(social.distinct_subscriptions(flat), positions, radius_km, payload=("zone_id",))
    return social.uncontacted(near, social.contact_pairs(flat))


def zone_pair_distance_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone, recommended pairs by distance in steps of 250 m."""
    t = _t(spark, tables_dir)
    return reach.distance_histogram(_near_pairs(t.flat(), t.cities()))


def backtest_friend_recommendations(spark: SparkSession, tables_dir: str, since=None) -> DataFrame:
    """Which pairs recommended from the rows before day ``since`` went on to message each other.

    The default day leaves the last four weeks of arrival days for the comparison.
    """
    t = _t(spark, tables_dir)
    since, _ = _recent_range(t, since, None)
    flat, day = t.flat(), F.lit(since).cast("date")
    earlier, later = flat.where(F.col("date") < day), flat.where(F.col("date") >= day)
    new = social.uncontacted(social.contact_pairs(later), social.contact_pairs(earlier))
    current = users.user_latest_city(locate.located_messages(earlier, t.cities()))
    return reach.recommendation_backtest(_near_pairs(earlier, t.cities()), new, current)


def rank_friend_recommendations(spark: SparkSession, tables_dir: str, outcome_days: int = 14, example_km: float = 3.0) -> DataFrame:
    """Every user's recommended friends, those first who are most likely to get in contact.

    What makes contact likely is learned from the last ``outcome_days`` arrival days: from all
    pairs that were within ``example_km`` before them, and which of these have messaged since.
    """
    t = _t(spark, tables_dir)
    _, last = _recent_range(t, None, None)
    since = last - _dt.timedelta(days=outcome_days - 1)
    flat, day = t.flat(), F.lit(since).cast("date")
    earlier, later = flat.where(F.col("date") < day), flat.where(F.col("date") >= day)
    examples = ranking.pair_traits(_near_pairs(earlier, t.cities(), example_km), earlier, since)
    model = ranking.fit_contact_model(examples, social.contact_pairs(later))
    traits = ranking.pair_traits(_near_pairs(flat, t.cities()), flat, last + _dt.timedelta(days=1))
    return ranking.ranked_friends(model.scored(traits))


# --- quality ----------------------------------------------------------------------------


def quarantine_invalid_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split the log into clean and quarantined tables; return the quarantined rows."""
    from geomarts.plans.maintenance import quarantine_events

    t = _t(spark, tables_dir)
    return quarantine_events(spark, t.flat(), out_dir)


# --- scheduled writes -------------------------------------------------------------------


def refresh_marts(spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of=None, start=None, end=None) -> DataFrame:
    """Rebuild and replace the three marts under ``out_dir``; returns rows per mart."""
    from geomarts.plans.refresh import refresh_marts as _refresh

    t = _t(spark, tables_dir)
    as_of = as_of or t.default_as_of()
    out_dir = out_dir or work_dir(spark, "marts")
    return _refresh(spark, t.flat(), t.cities(), out_dir, as_of, start, end)


def compact_events_by_date(spark: SparkSession, tables_dir: str, out_path: str | None = None, files_per_day: int = 2) -> DataFrame:
    """Copy of the log partitioned by arrival day with at most ``files_per_day`` files per day."""
    from geomarts.plans.maintenance import compact_events_by_date as _compact

    t = _t(spark, tables_dir)
    out_path = out_path or work_dir(spark, "compacted_events")
    return _compact(spark, t.path("geo_events"), out_path, files_per_day)


def dedupe_event_log(spark: SparkSession, tables_dir: str, clean_path: str | None = None, days=None) -> DataFrame:
    """Load the log's arrival days into a clean copy without exact re-deliveries."""
    from geomarts.plans.maintenance import dedupe_event_log as _dedupe

    t = _t(spark, tables_dir)
    clean_path = clean_path or work_dir(spark, "clean_events")
    return _dedupe(spark, t.path("geo_events"), clean_path, days)


def _split_recent(t: Tables, recent_days: int):
    lo, hi = t.arrival_days()
    if hi is None:
        return None, None, None
    start = max(lo, hi - _dt.timedelta(days=recent_days - 1))
    return lo, start, hi


def merge_user_mart_increment(spark: SparkSession, tables_dir: str, store: str | None = None, recent_days: int = 7) -> DataFrame:
    """Keep a stored user mart current by merging the last ``recent_days`` arrival days one
    at a time. A store that does not exist yet is first built from the days before them."""
    from geomarts.plans.refresh import init_user_store, merge_user_days

    t = _t(spark, tables_dir)
    store = store or work_dir(spark, "user_store")
    lo, start, hi = _split_recent(t, recent_days)
    if hi is None:
        return users.user_geo_mart(_messages(spark, tables_dir)).limit(0)
    flat, cities = t.flat(), t.cities()
    from geomarts.sources.tables import latest_version

    if latest_version(spark, f"{store.rstrip('/')}/mart") is None:
        init_user_store(spark, store, flat, cities, lo, start - _dt.timedelta(days=1))
    days = [start + _dt.timedelta(days=i) for i in range((hi - start).days + 1)]
    return merge_user_days(spark, store, flat, cities, days)


def backfill_late_zone_weeks(spark: SparkSession, tables_dir: str, store: str | None = None, recent_days: int = 7) -> DataFrame:
    """Recompute only the stored zone-mart weeks touched by the last ``recent_days`` arrival
    days. A store that does not exist yet is first built from the days before them."""
    from geomarts.plans.refresh import backfill_zone_weeks, write_zone_store, zone_store_exists

    t = _t(spark, tables_dir)
    store = store or work_dir(spark, "zone_store")
    lo, start, hi = _split_recent(t, recent_days)
    if hi is None:
        return zone_geo_mart(spark, tables_dir).limit(0)
    flat, cities = t.flat(), t.cities()
    if not zone_store_exists(spark, store):
        write_zone_store(marts.build_zone_mart(t.flat(lo, start - _dt.timedelta(days=1)), cities), store)
    return backfill_zone_weeks(spark, store, flat, cities, start, hi, first=lo)


__all__ = [name for name in dir() if not name.startswith("_") and callable(globals()[name])]
