"""Subscription and contact graphs, co-subscriber pairs and the radius pair join.

Pairing members of a channel is quadratic in the channel's size, and a few channels are
followed by a large share of all users. Two things keep it distributed:

* **Blocks for hot groups.** A group (a channel, or a channel's grid cell) with more than
  ``block`` members on the home side is split into ``k = ceil(n / block)`` buckets by a hash
  of the user id. Probe rows are copied to the k blocks of their row, home rows to the k
  blocks of their column, so the group's k x k blocks become separate join keys spread over
  many tasks instead of one. Small groups keep k = 1 and are not copied.
* **A grid for the radius.** The friend mart only needs pairs within ``radius_km``, so the
  members are joined on (channel, latitude band, longitude cell) of their positions rather
  than on the channel alone (see :mod:`geomarts.functions.geo`).

The hot-group table has at most (home rows / block) entries; it is broadcast only when it
has at most ``max_broadcast_groups`` rows, and joined by a shuffle otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.functions.geo import grid_home_cell, grid_probe_cells, haversine_km, planar_km
from geomarts.functions.order import canonical_pair
from geomarts.session import checkpoint_root
from geomarts.sources.events import flatten_subscriptions

DEFAULT_BLOCK = 256
MAX_BROADCAST_GROUPS = 200_000
#: Channels of one user that each of its subscriptions carries along.
MAX_LISTED_CHANNELS = 500


def distinct_subscriptions(flat_events: DataFrame) -> DataFrame:
    """Unique (channel_id, user_id) edges of exact ``'subscription'`` rows with both ids."""
    return flatten_subscriptions(flat_events).distinct()


def contact_pairs(flat_events: DataFrame) -> DataFrame:
    """Unordered pairs that exchanged a message, with the number of such message rows.

    Rows of exact type ``'message'`` with a sender and a different, non-null recipient; every
    row counts, both directions together. Partial aggregation runs before the shuffle.
    """
    m = flat_events.where(
        (F.col("event_type") == "message")
        & F.col("message_from").isNotNull()
        & F.col("message_to").isNotNull()
        & (F.col("message_from") != F.col("message_to"))
    )
    lo, hi = canonical_pair("message_from", "message_to")
    return m.groupBy(lo.alias("user_left"), hi.alias("user_right")).agg(F.count(F.lit(1)).alias("messages"))


def hot_groups(home: DataFrame, keys: list[str], block: int, max_broadcast_groups: int) -> tuple[DataFrame, bool]:
    """Groups of ``home`` with more than ``block`` rows and their bucket count k.

    At most rows / block groups can be hot. When there are at most ``max_broadcast_groups``
    of them they are read once (a bounded ``take``) into a local relation that is broadcast;
    otherwise the aggregate stays distributed and is joined by a shuffle.
    """
    sizes = home.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    hot = sizes.where(F.col("_n") > block).select(*keys, F.ceil(F.col("_n") / F.lit(block)).cast("int").alias("_k"))
    rows = hot.take(max_broadcast_groups + 1)
    if len(rows) <= max_broadcast_groups:
        return home.sparkSession.createDataFrame(rows, hot.schema), True
    return hot, False


def _with_blocks(df: DataFrame, hot: DataFrame, small: bool, keys: list[str], user: str, side: str, unordered: bool) -> DataFrame:
    h = F.broadcast(hot) if small else hot
    joined = df.join(h, keys, "left").withColumn("_k", F.coalesce(F.col("_k"), F.lit(1)))
    own = F.pmod(F.xxhash64(F.col(user)), F.col("_k").cast("long")).cast("int")
    first = own if unordered and side == "probe" else F.lit(0)
    last = own if unordered and side == "home" else F.col("_k") - 1
    others = F.explode(F.sequence(first, last))
    if side == "probe":
        return joined.withColumn("_bi", own).withColumn("_bj", others).drop("_k")
    return joined.withColumn("_bj", own).withColumn("_bi", others).drop("_k")


def block_join(
    probe: DataFrame,
    home: DataFrame,
    keys: list[str],
    user: str = "user_id",
    block: int = DEFAULT_BLOCK,
    max_broadcast_groups: int = MAX_BROADCAST_GROUPS,
    unordered: bool = False,
) -> DataFrame:
    """Inner equi-join of ``probe`` and ``home`` on ``keys`` with hot groups split into blocks.

    Columns of ``probe`` are prefixed ``l_`` and of ``home`` ``r_`` (keys stay unprefixed).
    Every (probe row, home row) pair sharing the keys appears exactly once, as in a plain join.

    With ``unordered``, for a table joined with itself on distinct users, every two different
    users appear once, in either order, which halves the blocks to compare.
    """
    hot, small = hot_groups(home, keys, block, max_broadcast_groups)
    p = _with_blocks(probe, hot, small, keys, user, "probe", unordered)
    h = _with_blocks(home, hot, small, keys, user, "home", unordered)
    p = p.select(*keys, "_bi", "_bj", *[F.col(c).alias("l_" + c) for c in probe.columns if c not in keys])
    h = h.select(*keys, "_bi", "_bj", *[F.col(c).alias("r_" + c) for c in home.columns if c not in keys])
    joined = p.join(h, keys + ["_bi", "_bj"], "inner")
    if unordered:
        joined = joined.where((F.col("_bi") < F.col("_bj")) | (F.col(f"l_{user}") < F.col(f"r_{user}")))
    return joined.drop("_bi", "_bj")


def _shared(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder. The pair joins read their input
    three times (hot-group sizes, probe side, home side); without this each read would
    recompute it from the log."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def co_subscriber_pairs_per_channel(subs: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """(channel_id, user_left, user_right) for every two members of a channel, left < right."""
    subs = _shared(subs)
    j = block_join(subs, subs, ["channel_id"], "user_id", block, unordered=True)
    lo, hi = canonical_pair("l_user_id", "r_user_id")
    return j.select("channel_id", lo.alias("user_left"), hi.alias("user_right"))


def _with_met(users: DataFrame, contacts: DataFrame) -> DataFrame:
    """Add ``met``: contacts of the user who also share a channel with it.

    Every such contact is listed once, at whichever of the two users has fewer of them, so an
    account that writes to everybody has no long list.
    """
    follows = users.select("user_id", "channels")
    met = contacts.select("user_left", "user_right")
    for side in ("left", "right"):
        met = met.join(follows.select(F.col("user_id").alias(f"user_{side}"), F.col("channels").alias(f"c_{side}")), f"user_{side}")
    # A missing list stands for a long one, which may share any channel.
    met = _shared(met.where(F.coalesce(F.arrays_overlap("c_left", "c_right"), F.lit(True))).select("user_left", "user_right"))
    counts = met.select(F.explode(F.array("user_left", "user_right")).alias("user_id")).groupBy("user_id").agg(F.count("*").alias("n"))
    for side in ("left", "right"):
        met = met.join(counts.select(F.col("user_id").alias(f"user_{side}"), F.col("n").alias(f"n_{side}")), f"user_{side}")
    here, other = F.struct(F.col("user_left").alias("user_id"), F.col("user_right").alias("other")), F.struct(F.col("user_right").alias("user_id"), F.col("user_left").alias("other"))
    lists = met.select(F.when(F.col("n_left") <= F.col("n_right"), here).otherwise(other).alias("at")).groupBy("at.user_id").agg(F.collect_list("at.other").alias("met"))
    return users.join(lists, "user_id", "left").withColumn("met", F.coalesce("met", F.array().cast("array<bigint>")))


def _co_subscribers(
    subs: DataFrame, contacts: DataFrame | None, positions: DataFrame | None, block: int, max_listed: int
) -> DataFrame:
    """Every two users who share a channel, once: user_left, user_right, shared_channels and, with
    ``positions``, both users' lat and lon. Pairs in ``contacts`` are left out.

    Each subscription carries the user's other channels, in order, and the contacts to leave out.
    Two users who meet in a channel can then tell whether it is the first one they share, and how
    many follow, so the pairs, far more than the subscriptions, are never shuffled or sorted.
    Users with more than ``max_listed`` channels carry no list; their pairs are grouped instead.
    """
    users = subs.groupBy("user_id").agg(F.array_sort(F.collect_set("channel_id")).alias("all_channels"))
    users = users.withColumn("channels", F.when(F.size("all_channels") <= max_listed, F.col("all_channels")))
    place = []
    if positions is not None:
        place = ["lat", "lon"]
        users = users.join(positions.select("user_id", *place), "user_id")
    users = _shared(users)
    if contacts is not None:
        users = _shared(_with_met(users, contacts))
    carried = ["user_id", *place, *(["met"] if contacts is not None else [])]
    members = users.select(*carried, "channels", F.posexplode("all_channels").alias("pos", "channel_id")).select(
        "channel_id",
        *carried,
        F.slice("channels", F.lit(1), F.col("pos")).alias("earlier"),
        F.slice("channels", F.col("pos") + 2, F.greatest(F.size("channels"), F.lit(0))).alias("later"),
    )

    def ends(met: DataFrame) -> DataFrame:
        if contacts is not None:
            met = met.where(~F.array_contains("l_met", F.col("r_user_id")) & ~F.array_contains("r_met", F.col("l_user_id")))
        in_order = F.col("l_user_id") < F.col("r_user_id")
        sides = [
            F.when(in_order, F.col(f"{a}_{c}")).otherwise(F.col(f"{b}_{c}")).alias(f"{c}_{side}")
            for side, a, b in (("left", "l", "r"), ("right", "r", "l"))
            for c in place
        ]
        lo, hi = canonical_pair("l_user_id", "r_user_id")
        return met.select(lo.alias("user_left"), hi.alias("user_right"), *sides, "shared_channels")

    listed = members.where(F.col("earlier").isNotNull())
    first = block_join(listed, listed, ["channel_id"], "user_id", block, unordered=True).where(~F.arrays_overlap("l_earlier", "r_earlier"))
    pairs = ends(first.withColumn("shared_channels", (F.size(F.array_intersect("l_later", "r_later")) + 1).cast("long")))
    if users.where(F.col("channels").isNull()).isEmpty():
        return pairs
    unlisted = members.where(F.col("earlier").isNull())
    once = F.col("r_earlier").isNotNull() | (F.col("l_user_id") < F.col("r_user_id"))
    met = ends(block_join(unlisted, members, ["channel_id"], "user_id", block).where(once).withColumn("shared_channels", F.lit(1)))
    others = [c for c in met.columns if c not in ("user_left", "user_right", "shared_channels")]
    grouped = met.groupBy("user_left", "user_right").agg(*[F.first(c).alias(c) for c in others], F.count("*").alias("shared_channels"))
    return pairs.unionByName(grouped)


def co_subscriber_pairs(subs: DataFrame, block: int = DEFAULT_BLOCK, max_listed: int = MAX_LISTED_CHANNELS) -> DataFrame:
    """Pairs sharing at least one channel, with the number of distinct channels shared."""
    return _co_subscribers(subs, None, None, block, max_listed)


def uncontacted_co_subscribers(
    subs: DataFrame, contacts: DataFrame, block: int = DEFAULT_BLOCK, max_listed: int = MAX_LISTED_CHANNELS
) -> DataFrame:
    """The rows of :func:`co_subscriber_pairs` that are not contact pairs."""
    return _co_subscribers(subs, contacts, None, block, max_listed)


def uncontacted(pairs: DataFrame, contacts: DataFrame) -> DataFrame:
    """Pairs that are not contact pairs (a message either way, on any day, excludes a pair)."""
    return pairs.join(contacts.select("user_left", "user_right"), ["user_left", "user_right"], "left_anti")


def co_subscriber_pair_positions(
    subs: DataFrame, contacts: DataFrame, positions: DataFrame, block: int = DEFAULT_BLOCK, max_listed: int = MAX_LISTED_CHANNELS
) -> DataFrame:
    """Uncontacted co-subscriber pairs with both users' positions and both distances.

    Positions are attached to the users before pairing, so the pair table is never joined back
    to the position table. Users without a position drop out before pairing.
    """
    return _co_subscribers(subs, contacts, positions, block, max_listed).select(
        "user_left",
        "user_right",
        "lat_left",
        "lon_left",
        "lat_right",
        "lon_right",
        haversine_km("lat_left", "lon_left", "lat_right", "lon_right").alias("distance_km"),
        planar_km("lat_left", "lon_left", "lat_right", "lon_right").alias("planar_km"),
    )


def _distance(metric: str):
    if metric == "haversine":
        return haversine_km
    if metric == "planar":
        return planar_km
    raise ValueError(f"unknown metric {metric!r}; use 'haversine' or 'planar'")


def nearby_co_subscribers(
    subs: DataFrame,
    positions: DataFrame,
    radius_km: float = 1.0,
    metric: str = "haversine",
    payload: tuple[str, ...] = (),
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Pairs of users who share a channel and whose positions lie within ``radius_km``.

    One row per pair (user_left < user_right) however many channels they share, with
    ``distance_km`` under ``metric`` and each ``payload`` column of ``positions`` taken from the
    left user (``<name>``). The members of each channel are joined on their grid cells, so only
    pairs in neighbouring cells are ever compared; the bound is inclusive.
    """
    dist = _distance(metric)
    cols = ["user_id", "lat", "lon", *payload]
    members = _shared(
        subs.join(positions.select(*cols), "user_id").where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    )
    band, cell = grid_home_cell("lat", "lon", radius_km)
    home = members.select("channel_id", band.alias("band"), cell.alias("cell"), *cols, band.alias("home_band"))
    probe = (
        members.withColumn("_c", F.explode(grid_probe_cells("lat", "lon", radius_km)))
        .select(
            "channel_id",
            F.col("_c.band").alias("band"),
            F.col("_c.cell").alias("cell"),
            *cols,
            band.alias("home_band"),
        )
    )
    j = block_join(probe, home, ["channel_id", "band", "cell"], "user_id", block)
    # Pairs inside one band are met from both sides; keep one orientation. Pairs across
    # adjacent bands are met once, with the lower point as the probe.
    keep = (F.col("l_user_id") != F.col("r_user_id")) & (
        (F.col("l_home_band") != F.col("r_home_band")) | (F.col("l_user_id") < F.col("r_user_id"))
    )
    d = dist(F.col("l_lat"), F.col("l_lon"), F.col("r_lat"), F.col("r_lon"))
    left_first = F.col("l_user_id") < F.col("r_user_id")
    near = j.where(keep).withColumn("distance_km", d).where(F.col("distance_km") <= F.lit(float(radius_km)))
    out = near.select(
        F.least("l_user_id", "r_user_id").alias("user_left"),
        F.greatest("l_user_id", "r_user_id").alias("user_right"),
        "distance_km",
        *[F.when(left_first, F.col("l_" + c)).otherwise(F.col("r_" + c)).alias(c) for c in payload],
    )
    # A pair sharing several channels is met once per channel; keep one row.
    return out.groupBy("user_left", "user_right").agg(
        F.min("distance_km").alias("distance_km"), *[F.first(c).alias(c) for c in payload]
    )


def recommendations_for_user(pairs: DataFrame) -> DataFrame:
    """Per user: number of recommended partners and the nearest one (ties to the smaller id)."""
    both = pairs.select(
        F.col("user_left").alias("user_id"), F.col("user_right").alias("partner"), "distance_km"
    ).unionByName(
        pairs.select(F.col("user_right").alias("user_id"), F.col("user_left").alias("partner"), "distance_km")
    )
    agg = both.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("friends"),
        F.min(F.struct("distance_km", "partner")).alias("_near"),
    )
    return agg.select(
        "user_id",
        "friends",
        F.col("_near.partner").alias("nearest_friend"),
        F.col("_near.distance_km").alias("nearest_km"),
    )


def recommendations_per_zone(mart: DataFrame) -> DataFrame:
    """Recommended pairs per zone and the distinct users they involve."""
    ends = mart.select("zone_id", F.explode(F.array("user_left", "user_right")).alias("user_id"))
    return ends.groupBy("zone_id").agg(
        (F.count(F.lit(1)) / 2).cast("long").alias("pairs"),
        F.count_distinct("user_id").alias("users"),
    )
