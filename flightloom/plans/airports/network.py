"""Graph algorithms on the route network: PageRank, connected components and earliest arrivals.

Only codes of three uppercase letters are included, so there are at most 26**3 = 17,576 airports.
This bound makes it safe to broadcast tables with one row per airport. Flights are aggregated to
routes once; the algorithms then iterate over the routes and checkpoint every few iterations.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightloom.functions.flights import is_route
from flightloom.functions.times import to_microseconds, utc_date
from flightloom.operators.joins import lookup_join
from flightloom.operators.relational import count_by, create_empty_df
from flightloom.session import estimate_partition_count
from flightloom.storage import cached, materialize

DAMPING = 0.85
MIN_CONNECTION = timedelta(minutes=30)

_CHECKPOINT_INTERVAL = 5

# Virtual node representing all airports without departures. Cannot collide with a real code.
_DANGLING_NODE = "*"


def _count_route_flights(flights: DataFrame) -> DataFrame:
    """Count flights (``cnt``) per ``origin`` and destination ``airport``."""
    keys = [
        F.col("departure_airport").alias("origin"),
        F.col("arrival_airport").alias("airport"),
    ]
    return materialize(count_by(flights.where(is_route()), keys))


def _get_route_airports(routes: DataFrame) -> DataFrame:
    """Return every origin or destination airport with its departure and arrival counts."""
    nodes = routes.select("origin", "cnt", F.lit(0)).union(
        routes.select("airport", F.lit(0), "cnt")
    )
    metrics = ("departure_count", "arrival_count")
    by_airport = nodes.toDF("airport", *metrics).groupBy("airport")
    return materialize(by_airport.agg(*(F.sum(name).alias(name) for name in metrics)))


def _partition_by_destination(edges: DataFrame, route_count: int) -> DataFrame:
    """Partition edges by destination so that aggregating incoming edges needs no shuffle."""
    return edges.repartition(
        estimate_partition_count(edges.sparkSession, route_count), "airport"
    )


def _join_origin_state(edges: DataFrame, state: DataFrame) -> DataFrame:
    return edges.join(
        F.broadcast(state.withColumnRenamed("airport", "origin")), "origin"
    )


def _build_transition_weights(
    routes: DataFrame, airports: DataFrame, node_count: int
) -> DataFrame:
    """Compute the transition probability (``share``) from each origin to each destination.

    Dangling nodes (airports without departures) distribute their score uniformly. Connecting each
    to every airport would take O(n**2) edges, so one virtual node collects and redistributes it.
    """
    origins = airports.select(F.col("airport").alias("origin"), "departure_count")
    route_edges = routes.join(F.broadcast(origins), "origin").select(
        "origin", "airport", (F.col("cnt") / F.col("departure_count")).alias("share")
    )
    uniform_edges = airports.select(
        F.lit(_DANGLING_NODE), "airport", F.lit(1 / node_count)
    )
    edges = route_edges.union(uniform_edges)
    # Keep zero-weight edges to the virtual node, since teleportation also originates from it.
    dangling_share = F.when(F.col("departure_count") == 0, F.col("share")).otherwise(
        0.0
    )
    dangling_edges = (
        edges.join(F.broadcast(airports), "airport")
        .groupBy("origin")
        .agg(F.lit(_DANGLING_NODE), F.sum(dangling_share))
    )
    return edges.union(dangling_edges)


def compute_pagerank(flights: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each airport's PageRank ``score``, with routes weighted by flight count."""
    routes = _count_route_flights(flights)
    airports = _get_route_airports(routes)
    edges = _build_transition_weights(routes, airports, max(airports.count(), 1))
    # The virtual node's uniform outgoing edges also provide the initial scores and teleportation.
    is_uniform_edge = F.col("origin") == _DANGLING_NODE
    teleport = F.when(is_uniform_edge, 1 - DAMPING).otherwise(0)
    new_score = F.sum(F.col("share") * (DAMPING * F.col("score") + teleport))
    with cached(_partition_by_destination(edges, routes.count())) as edges:
        scores = edges.where(is_uniform_edge).select(
            "airport", F.col("share").alias("score")
        )
        for iteration in range(0, iterations, _CHECKPOINT_INTERVAL):
            for _ in range(min(_CHECKPOINT_INTERVAL, iterations - iteration)):
                contributions = _join_origin_state(edges, scores).groupBy("airport")
                scores = contributions.agg(new_score.alias("score"))
            scores = materialize(scores)
    return scores.join(F.broadcast(airports), "airport")


def find_connected_components(flights: DataFrame) -> DataFrame:
    """Label each airport with its component's busiest airport and the hop distance from that hub.

    Uses minimum-label propagation: each airport starts as its own hub and repeatedly takes the
    top-ranked hub among its neighbours, adding one hop. Labels and distances converge together.
    """
    routes = _count_route_flights(flights)
    airports = _get_route_airports(routes)
    edges = (
        routes.select("origin", "airport")
        .union(routes.select("airport", "origin"))
        .union(airports.select("airport", "airport"))
    )
    initial_label = F.struct(
        (-F.col("departure_count")).alias("rank"),
        F.col("airport").alias("hub"),
        F.lit(0).alias("hops"),
    )
    hop_cost = (F.col("origin") != F.col("airport")).cast("int")
    new_label = F.min(F.col("best").withField("hops", F.col("best.hops") + hop_cost))
    label = F.min(F.when(hop_cost == 0, F.col("best")))

    state = airports.select(
        "airport", initial_label.alias("best"), F.lit(True).alias("changed")
    )
    with cached(_partition_by_destination(edges, routes.count()).distinct()) as edges:
        while not state.where("changed").isEmpty():
            for _ in range(_CHECKPOINT_INTERVAL):
                messages = _join_origin_state(edges, state).groupBy("airport")
                state = messages.agg(
                    new_label.alias("best"), (new_label < label).alias("changed")
                )
            state = materialize(state)
    return state.select(
        "airport",
        F.col("best.hub").alias("hub_airport"),
        F.count("*").over(Window.partitionBy("best.hub")).alias("network_size"),
        F.col("best.hops").alias("hop_count"),
    )


def _build_timetable(flights: DataFrame) -> DataFrame:
    """Return valid, non-cancelled legs with the earliest arrival per route and departure time."""
    valid_flights = flights.where(
        is_route()
        & (F.col("arrival_time") > F.col("departure_time"))
        & ~F.col("status").eqNullSafe("cancelled")
    )
    return valid_flights.groupBy(
        F.col("departure_airport").alias("origin"),
        F.col("arrival_airport").alias("airport"),
        "departure_time",
    ).agg(F.min("arrival_time").alias("arrival_time"), F.count("*").alias("cnt"))


def earliest_from_hub(flights: DataFrame) -> DataFrame:
    """Find the earliest arrival at each airport from the busiest hub, per departure day.

    Itineraries have any number of legs, at least `MIN_CONNECTION` apart, and must finish by the end
    of the next day. All days are processed together: each iteration extends the frontier (the
    arrivals that just improved) by one leg.
    """
    timetable = materialize(_build_timetable(flights))
    departure_counts = timetable.groupBy("origin").agg(F.sum("cnt").alias("cnt"))
    hub = departure_counts.orderBy(F.desc("cnt"), "origin").first()
    if hub is None:
        schema = "start_dt date, airport string, earliest_arrival timestamp"
        return create_empty_df(flights.sparkSession, schema)

    departure_dt = utc_date("departure_time")
    start_days = F.explode(F.array(departure_dt, F.date_sub(departure_dt, 1)))
    legs = timetable.withColumn("start_dt", start_days).where(
        F.datediff(utc_date("arrival_time"), "start_dt") <= 1
    )
    layover_micros = F.unix_micros("departure_time") - F.unix_micros("earliest_arrival")
    new_arrival = F.min("arrival_time")
    best_arrival = F.min("earliest_arrival")

    next_legs = legs.where(
        (F.col("origin") == hub.origin) & (F.col("start_dt") == departure_dt)
    )
    arrivals = next_legs.where(F.lit(False)).withColumnRenamed(
        "arrival_time", "earliest_arrival"
    )
    while True:
        arrivals = materialize(
            next_legs.select("start_dt", "airport", "arrival_time")
            .unionByName(arrivals, allowMissingColumns=True)
            .groupBy("start_dt", "airport")
            .agg(
                F.least(new_arrival, best_arrival).alias("earliest_arrival"),
                (best_arrival.isNull() | (new_arrival < best_arrival)).alias(
                    "improved"
                ),
            )
        )
        frontier = arrivals.where("improved").withColumnRenamed("airport", "origin")
        if frontier.isEmpty():
            return arrivals.where(F.col("airport") != hub.origin).drop("improved")
        connections = lookup_join(legs, frontier, ["start_dt", "origin"])
        next_legs = connections.where(layover_micros >= to_microseconds(MIN_CONNECTION))
