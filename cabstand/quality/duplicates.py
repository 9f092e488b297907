"""Detection of duplicate trips, near-duplicates and fingerprint collisions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    create_map,
    explode,
    expr,
    floor,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from cabstand.functions.amounts import decimal_sum, exact_sum
from cabstand.functions.file_names import file_month_number
from cabstand.functions.keys import priced_fingerprint, trip_fingerprint
from cabstand.functions.times import clock_seconds
from cabstand.operators.components import connected_components
from cabstand.operators.joins import flag_bloom_matches, join_aggregate
from cabstand.plans.fact import TRIP_KEY_BY_CARDINALITY, ROUTE_KEY, TRIP_KEY
from cabstand.scratch import materialize
from cabstand.services import SERVICE_NAMES

_BLOCKING_KEY = ("vendor_id", *ROUTE_KEY)

# Adjacency is symmetric, so four of a cell's eight neighbours are enough to cover every pair.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))
_CELLS_PER_TILE = 100


def find_duplicate_trips(valid_records: DataFrame) -> DataFrame:
    """Return duplicated trips with their record, service and file counts and min/max totals.

    The ``collect_set`` is bounded by the number of monthly files, not the number of duplicates.
    """
    service_flags = [
        bool_or(col("service_type") == name).cast("bigint") for name in SERVICE_NAMES
    ]
    return (
        valid_records.groupBy(*TRIP_KEY_BY_CARDINALITY)
        .agg(
            count("*").alias("copies"),
            sum(service_flags).alias("services"),
            size(collect_set("source_file")).cast("bigint").alias("files"),
            F.min("total_amount").cast("double").alias("min_total"),
            F.max("total_amount").cast("double").alias("max_total"),
        )
        .filter("copies > 1")
        .select(*TRIP_KEY, "copies", "services", "files", "min_total", "max_total")
    )


def find_fingerprint_collisions(records: DataFrame) -> DataFrame:
    """Return distinct trips that share a load fingerprint within a service.

    Records are deduplicated by trip key first, so each window partition holds only the few keys
    that concatenate to the same string.
    """
    trips = records.groupBy("service_type", *TRIP_KEY).agg(
        count("*").alias("row_count"), F.min("source_file").alias("first_file")
    )
    trips_per_fingerprint = count("*").over(
        Window.partitionBy("unique_row_id", "service_type")
    )
    return (
        trips.withColumn("unique_row_id", trip_fingerprint(TRIP_KEY))
        .withColumn("sharing", trips_per_fingerprint)
        .filter("sharing > 1")
        .select("service_type", *TRIP_KEY, "unique_row_id", "row_count", "first_file")
    )


def compare_merge_keys(records: DataFrame) -> DataFrame:
    """Report what merging all files in order would insert and skip, per service and fingerprint.

    The 'trip' fingerprint skips later corrections, while 'priced' inserts them as additional
    trips. The difference in rows and revenue shows the impact of the choice of merge key.

    Matching fingerprints imply matching timestamps, so both merges insert a record whose
    timestamps appear in no other file. These records are aggregated by file name, and only the
    rest by fingerprint.
    """

    def grouping_key(fingerprint: Column) -> Column:
        file_key = col("source_file").cast("binary")
        return when(col("may_recur"), unhex(fingerprint)).otherwise(file_key)

    trip_key = grouping_key(trip_fingerprint(TRIP_KEY))
    priced_key = grouping_key(priced_fingerprint(TRIP_KEY))
    merge_keys = create_map(lit("trip"), trip_key, lit("priced"), priced_key)
    group_columns = ("service_type", "fingerprint")
    is_first = col("file") == F.min("file").over(
        Window.partitionBy("id", *group_columns)
    )
    return (
        _flag_cross_file_candidates(records)
        .select("*", explode(merge_keys).alias("fingerprint", "id"))
        .groupBy("id", *group_columns, file_month_number().alias("file"))
        .agg(count("*").alias("copies"), decimal_sum("total_amount").alias("total"))
        .withColumn("is_first", is_first)
        .withColumn("stored_total", when(col("is_first"), col("total")))
        .groupBy(*group_columns)
        .agg(
            expr("sum(IF(is_first, copies, 0))").alias("stored_rows"),
            expr("sum(IF(is_first, 0, copies))").alias("skipped_rows"),
            exact_sum("stored_total").alias("stored_revenue"),
        )
    )


def near_duplicates(trips: DataFrame, tolerance: int = 10) -> DataFrame:
    """Cluster distinct trips with the same vendor and route and nearly identical timestamps.

    Two trips match if both their pickup and dropoff times differ by at most ``tolerance`` seconds.
    Matches are grouped transitively. Each trip in a group of two or more is returned with the
    group size and the timestamps of the group's earliest trip. Timestamps must be whole seconds.

    To avoid materializing trip pairs, trips are bucketed into a grid by pickup and dropoff time.
    Cells are small enough that all trips in a cell match, which also limits a cell to
    (tolerance + 1)^2 trips. Only adjacent cells can share an edge, and the groups are the
    connected components of the cell graph.
    """
    trip_times = trips.select(
        *TRIP_KEY,
        clock_seconds("pickup_datetime").alias("start"),
        clock_seconds("dropoff_datetime").alias("stop"),
    )
    cells = materialize(
        _group_into_cells(_filter_match_candidates(trip_times, tolerance), tolerance)
    )
    components = connected_components(_build_cell_edges(cells, tolerance))
    labelled_cells = materialize(
        cells.join(components, "node", "left")
        .filter("component IS NOT NULL OR size(trips) > 1")
        .select(
            *_BLOCKING_KEY, "trips", coalesce("component", "node").alias("component")
        )
    )
    groups = labelled_cells.groupBy("component").agg(
        F.min(array_min("trips")).alias("first"),
        F.sum(size("trips")).alias("group_size"),
    )
    return (
        join_aggregate(labelled_cells, groups, "component")
        .selectExpr(*_BLOCKING_KEY, "inline(trips)", "first", "group_size")
        .selectExpr(
            *TRIP_KEY,
            "first.pickup_datetime AS group_pickup",
            "first.dropoff_datetime AS group_dropoff",
            "group_size",
        )
    )


def _flag_cross_file_candidates(records: DataFrame) -> DataFrame:
    """Flag records whose timestamps appear in multiple files of the same service.

    The Bloom filter may produce false positives. Like the fingerprints, the hash skips a null
    timestamp, regardless of whether it is the pickup or the dropoff.
    """
    seconds = map(clock_seconds, ("pickup_datetime", "dropoff_datetime"))
    hashed_records = records.withColumn("times", xxhash64("service_type", *seconds))
    file_month = file_month_number()
    hash_flags = hashed_records.groupBy("times").agg(
        (F.min(file_month) < F.max(file_month)).alias("recurs")
    )
    return flag_bloom_matches(
        hashed_records, hash_flags.filter("recurs"), ["times"], "may_recur"
    )


def _filter_match_candidates(trip_times: DataFrame, tolerance: int) -> DataFrame:
    """Filter out trips that cannot have a match, which is nearly all of them.

    Within each tile of the time grid, a trip is kept if the previous or next pickup is within the
    tolerance. Trips near a tile boundary are always kept, as their match may be in another tile.
    """
    tile_width = _CELLS_PER_TILE * (tolerance + 1)
    tile_keys = [floor(col(column) / tile_width) for column in ("start", "stop")]
    pickup_window = Window.partitionBy(*tile_keys, *_BLOCKING_KEY).orderBy("start")
    is_interior = " AND ".join(
        f"pmod({column}, {tile_width}) BETWEEN {tolerance} AND {tile_width - 1 - tolerance}"
        for column in ("start", "stop")
    )
    return trip_times.select(
        "*",
        lag("start").over(pickup_window).alias("previous"),
        lead("start").over(pickup_window).alias("next"),
    ).filter(
        f"start - previous <= {tolerance} OR next - start <= {tolerance} OR NOT ({is_interior})"
    )


def _group_into_cells(trip_times: DataFrame, tolerance: int) -> DataFrame:
    """Collect ``trips`` per grid cell, sorted so that adjacent cells get nearby ``node`` IDs."""
    x, y = (floor(col(column) / (tolerance + 1)) for column in ("start", "stop"))
    trip = struct("start", "stop", "pickup_datetime", "dropoff_datetime")
    return (
        trip_times.groupBy(x.alias("x"), y.alias("y"), *_BLOCKING_KEY)
        .agg(collect_list(trip).alias("trips"))
        .orderBy(*_BLOCKING_KEY, "x", "y")
        .withColumn("node", monotonically_increasing_id())
    )


def _build_cell_edges(cells: DataFrame, tolerance: int) -> DataFrame:
    neighbours = ", ".join(
        f"struct(x + {dx} AS x, y + {dy} AS y)" for dx, dy in _NEIGHBOUR_OFFSETS
    )
    probe_cells = cells.selectExpr(
        "node", "trips", *_BLOCKING_KEY, f"inline(array({neighbours}))"
    ).alias("own")
    join_condition = " AND ".join(
        f"own.{name} <=> other.{name}" for name in ("x", "y", *_BLOCKING_KEY)
    )
    within_tolerance = (
        f"abs(a.start - b.start) <= {tolerance} AND abs(a.stop - b.stop) <= {tolerance}"
    )
    return (
        probe_cells.join(cells.alias("other"), expr(join_condition))
        .filter(f"exists(own.trips, a -> exists(other.trips, b -> {within_tolerance}))")
        .select("own.node", "other.node")
    )
