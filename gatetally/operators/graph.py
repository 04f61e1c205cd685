"""Algorithms on the bipartite graph of users and their devices.

Guest accounts and placeholder device ids are supernodes, adjacent to much of the graph. To handle
this skew, neighbour lists are never self-joined or collected: values propagate along edges through
salted joins and are combined with map-side partial aggregation. Iterative algorithms checkpoint
to shared scratch storage, so losing an executor costs a few iterations at most.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatetally.functions.measures import zero_if_null
from gatetally.functions.times import MINUTE, period_index
from gatetally.operators.joins import (
    HotKeys,
    lookup_join,
    repeated_lookups,
    filter_frequent_keys,
)
from gatetally.sources.scratch import materialize

_STEPS_BETWEEN_SAVES = 5


def build_user_device_edges(rows: DataFrame) -> DataFrame:
    """Return the distinct non-null (user, device) pairs."""
    has_ids = F.col("user_id").isNotNull() & F.col("device_id").isNotNull()
    return rows.filter(has_ids).select("user_id", "device_id").distinct()


def find_burst_devices(rows: DataFrame, min_users: int = 10) -> DataFrame:
    """Find devices that tried at least ``min_users`` users from one IP in a broker-time minute."""
    minute = period_index(F.col("broker_time"), MINUTE).alias("minute")
    burst_keys = ["device_id", "ip", "minute"]
    attempts = rows.select("device_id", "ip", minute, "user_id").dropna()
    # Few groups have min_users rows, so filter by row count before deduplicating.
    user_counts = (
        filter_frequent_keys(attempts, burst_keys, min_users)
        .distinct()
        .groupBy(*burst_keys)
        .count()
    )
    return (
        user_counts.filter(F.col("count") >= min_users).select("device_id").distinct()
    )


def find_user_clusters(edges: DataFrame) -> DataFrame:
    """Return each user's connected component: its minimum user id, user count and device count."""
    edges = materialize(edges)
    # Represent each device by its minimum user id, giving a graph of users who share devices.
    owners = materialize(
        edges.groupBy("device_id").agg(F.min("user_id").alias("owner"))
    )
    user_edges = lookup_join(edges, owners, ["device_id"]).select(
        F.col("user_id").alias("node"), F.col("owner").alias("neighbour")
    )
    users = (
        edges.select(F.col("user_id").alias("node"), F.lit(0).alias("devices"))
        .unionByName(
            owners.select(F.col("owner").alias("node"), F.lit(1).alias("devices"))
        )
        .groupBy("node")
        .agg(F.sum("devices").alias("devices"))
    )
    labelled = users.join(connected_components(user_edges), "node", "left")
    members = materialize(labelled.withColumn("label", F.coalesce("label", "node")))
    cluster_sizes = members.groupBy("label").agg(
        F.min("node").alias("cluster_id"),
        F.count("*").alias("cluster_users"),
        F.sum("devices").alias("cluster_devices"),
    )
    return lookup_join(members, cluster_sizes, ["label"]).select(
        F.col("node").alias("user_id"), "cluster_id", "cluster_users", "cluster_devices"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with its component's representative, omitting nodes with only self-loops.

    Uses local contraction (Lacki, Mirrokni and Wlodarczyk, "Connected Components at Scale via
    Local Contractions", 2018). Nodes get a pseudo-random rank and each merges into the
    lowest-ranked node within two hops. The graph shrinks by a constant factor per iteration, so
    even a long chain takes a logarithmic number of iterations, each cheaper than the last.
    """
    label_mappings = []
    for step in count():
        edges = materialize(_symmetrise_edges(edges))
        if edges.isEmpty():
            break
        hot = HotKeys.of(edges, "node")
        label_mappings.append(
            materialize(_min_label_within_two_hops(edges, hot, seed=step))
        )
        edges = _relabel_and_reverse_edges(
            _relabel_and_reverse_edges(edges, label_mappings[-1], hot),
            label_mappings[-1],
            hot,
        )

    labels = (
        label_mappings.pop()
        if label_mappings
        else edges.withColumnRenamed("neighbour", "label")
    )
    for mapping in reversed(label_mappings):
        final_labels = labels.select(
            F.col("node").alias("label"), F.col("label").alias("final")
        )
        labels = lookup_join(mapping, final_labels, ["label"], "left").select(
            "node", F.coalesce("final", "label").alias("label")
        )
    return labels


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    node = F.col("node")
    neighbour = F.col("neighbour")
    bidirectional = F.stack(F.lit(2), node, neighbour, neighbour, node).alias(
        "node", "neighbour"
    )
    return edges.filter(node != neighbour).select(bidirectional).distinct()


def _min_label_within_two_hops(edges: DataFrame, hot: HotKeys, seed: int) -> DataFrame:
    def to_ranked_label(name: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), name).alias("rank"), F.col(name).alias("label")
        )

    one_hop_labels = edges.groupBy("node").agg(
        F.min(F.least(to_ranked_label("node"), to_ranked_label("neighbour"))).alias(
            "lowest"
        )
    )
    return (
        lookup_join(edges, one_hop_labels, ["node"], hot=hot)
        .groupBy(F.col("neighbour").alias("node"))
        .agg(F.min("lowest")["label"].alias("label"))
    )


def _relabel_and_reverse_edges(
    edges: DataFrame, labels: DataFrame, hot: HotKeys
) -> DataFrame:
    return lookup_join(edges, labels, ["node"], hot=hot).select(
        F.col("neighbour").alias("node"), F.col("label").alias("neighbour")
    )


def compute_hop_distances(edges: DataFrame, flagged_devices: DataFrame) -> DataFrame:
    """Return each reachable user's nearest flagged device and the number of devices on the path.

    Ties are broken by the lowest device id.
    """
    user_node = F.concat(F.lit("u"), "user_id")
    device_node = F.concat(F.lit("d"), "device_id")
    symmetric_edges = _symmetrise_edges(
        edges.select(user_node.alias("node"), device_node.alias("neighbour"))
    )
    initial_route = F.struct(
        F.lit(0).alias("distance"), F.col("device_id").alias("origin")
    )
    sources = flagged_devices.select(
        device_node.alias("node"), initial_route.alias("route")
    )
    routes = find_shortest_paths(
        symmetric_edges.withColumn("length", F.lit(1)), sources
    )
    return routes.filter(F.col("node").startswith("u")).selectExpr(
        "substr(node, 2) as user_id",
        "int((route.distance + 1) div 2) as hops",
        "route.origin as nearest_device",
    )


def find_shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the shortest ``route`` (``distance`` and ``origin``) to each reachable ``node``.

    ``edges`` must be symmetric and have a positive ``length``. Each iteration extends routes by one
    edge and drops the edges of settled nodes. It also contracts nodes of degree one or two, adding
    a shortcut edge between their neighbours; their routes are resolved afterwards. Contraction
    shortens every chain by a third, so the number of iterations is logarithmic, and it never
    generates pairs of a supernode's neighbours.
    """
    edges = materialize(edges)
    routes = materialize(sources)
    settled_distance = 0
    contractions = []
    hot = HotKeys.of(edges, "node")
    while True:
        reached = lookup_join(edges, routes, ["node"], hot=hot)
        relaxed_routes = materialize(_extended(routes, reached))
        routes = relaxed_routes.drop("improved")
        min_improved_distance = (
            relaxed_routes.filter("improved").agg(F.min("route.distance")).first()[0]
        )
        if min_improved_distance is None:
            break
        contractions.append(
            materialize(_select_nodes_to_contract(edges, seed=len(contractions)))
        )
        settled_edges = reached.filter(F.col("route.distance") <= settled_distance)
        edges = materialize(_contract_edges(edges, contractions[-1], settled_edges))
        settled_distance = min_improved_distance

    for contracted_nodes in reversed(contractions):
        incoming_edges = contracted_nodes.select("node", F.inline("ends")).toDF(
            "neighbour", "node", "length"
        )
        reached = lookup_join(incoming_edges, routes, ["node"], hot=hot)
        routes = materialize(_extended(routes, reached).drop("improved"))
    return routes


def _extended(routes: DataFrame, reached: DataFrame) -> DataFrame:
    """Relax the ``reached`` edges and return each node's best route with an ``improved`` flag."""
    extended_route = F.col("route").withField(
        "distance", F.col("route.distance") + F.col("length")
    )
    candidates = reached.select(
        F.col("neighbour").alias("node"), extended_route.alias("route")
    )
    all_routes = routes.withColumn("improved", F.lit(False)).unionByName(
        candidates.withColumn("improved", F.lit(True))
    )
    best_route = F.min(F.struct("route", "improved")).alias("best")
    return all_routes.groupBy("node").agg(best_route).select("node", "best.*")


def _select_nodes_to_contract(edges: DataFrame, seed: int) -> DataFrame:
    """Select an independent set of nodes of degree at most two, with their edges in ``ends``."""

    def rank(name: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), name).alias("rank"), F.col(name).alias("name")
        )

    endpoint = F.struct("neighbour", "length")
    endpoints = F.array_distinct(F.array(F.min(endpoint), F.max(endpoint))).alias(
        "ends"
    )
    low_degree_nodes = (
        edges.groupBy("node")
        .agg(F.count("*").alias("edges"), endpoints)
        .filter("edges <= 2")
    )
    edges_to_higher_rank = low_degree_nodes.select("node", F.inline("ends")).filter(
        rank("node") < rank("neighbour")
    )
    excluded_nodes = edges_to_higher_rank.selectExpr("neighbour as node").distinct()
    return low_degree_nodes.drop("edges").join(excluded_nodes, "node", "left_anti")


def _contract_edges(
    edges: DataFrame, contracted_nodes: DataFrame, settled_edges: DataFrame
) -> DataFrame:
    """Replace the edges of ``contracted_nodes`` with shortcuts and drop ``settled_edges``."""
    shortcuts = contracted_nodes.filter(F.size("ends") == 2).selectExpr(
        "ends[0].neighbour as node",
        "ends[1].neighbour as neighbour",
        "ends[0].length + ends[1].length as length",
    )
    dropped_edges = contracted_nodes.select("node", F.inline("ends")).unionByName(
        settled_edges.drop("route")
    )
    changes = shortcuts.withColumn("stays", F.lit(True)).unionByName(
        dropped_edges.withColumn("stays", F.lit(False))
    )
    bidirectional = F.stack(F.lit(2), "node", "neighbour", "neighbour", "node")
    return (
        changes.select(bidirectional.alias("node", "neighbour"), "length", "stays")
        .unionByName(edges.withColumn("stays", F.lit(True)))
        .groupBy("node", "neighbour")
        .agg(F.min(F.struct("length", "stays")).alias("shortest"))
        .filter("shortest.stays")
        .select("node", "neighbour", "shortest.length")
    )


def propagate_risk(
    edges: DataFrame, flagged_devices: DataFrame, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each user's personalised PageRank from ``flagged_devices`` in ``steps`` iterations.

    Scores start at 1 on flagged devices and 0 elsewhere. In each iteration, a node distributes its
    score evenly over its edges. Its new score is ``damping`` times its incoming contributions plus
    ``1 - damping`` times its initial score. The graph is bipartite, so user scores depend only on
    the previous device scores and vice versa, and each iteration needs to compute only one side.
    """
    if steps < 1:
        raise ValueError("risk needs at least one step to reach a user")
    edges = materialize(edges)
    users = edges.groupBy("user_id").agg(F.count("*").alias("user_links"))
    devices = materialize(
        edges.groupBy("device_id")
        .agg(F.count("*").alias("device_links"))
        .join(flagged_devices.withColumn("base", F.lit(1.0)), "device_id", "left")
        .fillna(0.0, ["base"])
    )
    # A node's contribution ("share") is its score divided by its degree. Each edge carries the
    # destination's attributes needed to compute its outgoing contribution from the incoming ones.
    user_contrib = damping * F.sum("share") / F.max("user_links")
    device_score = (1 - damping) * F.max("base") + damping * F.sum("share")
    device_contrib = device_score / F.max("device_links")

    # With an even number of steps, propagation starts from the users, whose initial scores are 0.
    initial_score = 1.0 if steps % 2 else 1 - damping
    contribs = devices.filter(F.col("base") > 0).select(
        "device_id", (initial_score / F.col("device_links")).alias("share")
    )
    edges_to_users = lookup_join(edges, users, ["user_id"])
    edges_to_devices = lookup_join(edges, devices, ["device_id"])
    with (
        repeated_lookups(
            edges_to_users, "device_id", counted_in=edges
        ) as send_to_users,
        repeated_lookups(
            edges_to_devices, "user_id", counted_in=edges
        ) as send_to_devices,
    ):
        for step in range(steps - 1 + steps % 2):
            if step % 2:
                contribs = (
                    send_to_devices(contribs)
                    .groupBy("device_id")
                    .agg(device_contrib.alias("share"))
                )
            else:
                contribs = (
                    send_to_users(contribs)
                    .groupBy("user_id")
                    .agg(user_contrib.alias("share"))
                )
            if (step + 1) % _STEPS_BETWEEN_SAVES == 0:
                contribs = materialize(contribs)
        contribs = materialize(contribs)
    return users.join(contribs, "user_id", "left").select(
        "user_id",
        F.col("user_links").alias("devices"),
        zero_if_null(F.col("share") * F.col("user_links")).alias("risk"),
    )
