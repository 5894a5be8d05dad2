"""Spatial analytics: walkable clusters, nearest stocked stations and rebalancing pairs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.analytics.grains import get_current_listings, aggregate_station_hours
from spokehouse.operators import graphs, proximity
from spokehouse.session import get_shuffle_partitions
from spokehouse.sources.scratch import ScratchWorkspace, materialize


def get_station_locations(station_info: DataFrame) -> DataFrame:
    """Return each station's current ``site`` and capacity, excluding null or (0, 0) coordinates."""
    lat, lon = F.col("lat"), F.col("lon")
    listings = get_current_listings(station_info, "lat", "lon", "capacity")
    valid_listings = listings.filter(
        lat.isNotNull() & lon.isNotNull() & ((lat != 0) | (lon != 0))
    )
    # Adding zero normalizes -0.0 to 0.0, so equal coordinates have the same hash.
    site = F.struct((lat + 0.0).alias("lat"), (lon + 0.0).alias("lon"))
    return materialize(
        valid_listings.select("station_id", site.alias("site"), "capacity"), "stations"
    )


def find_walkable_clusters(station_info: DataFrame, walk_m: float = 300) -> DataFrame:
    """Cluster stations into connected components, linking those at most ``walk_m`` apart.

    All stations in a grid cell are connected, so components are computed on the graph of cells,
    in which each node has a bounded degree.
    """
    stations = get_station_locations(station_info)
    grid_cell = proximity.get_grid_cell(F.col("site"), walk_m)
    sites = stations.groupBy("site").agg(F.count("*").alias("weight"))
    nearby_weights = materialize(
        proximity.sum_weight_within_radius(sites, walk_m), "reach"
    )
    components = graphs.connected_components(
        nearby_weights.select(grid_cell.alias("node"), F.col("cell").alias("neighbour"))
    )
    neighbour_counts = nearby_weights.groupBy("site").agg(
        (F.sum("weight") - 1).alias("neighbours")
    )
    members = materialize(
        stations.join(neighbour_counts, "site")
        .withColumn("node", grid_cell)
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
        .select("station_id", "neighbours", "capacity", "component"),
        "members",
    )
    clusters = members.groupBy("component").agg(
        F.min("station_id").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
        F.sum(F.coalesce("capacity", F.lit(0))).alias("cluster_capacity"),
    )
    return members.join(clusters, "component").select(
        "station_id", "cluster_id", "neighbours", "cluster_size", "cluster_capacity"
    )


def _get_hourly_min_bikes(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the minimum bike count per station-hour for stations with a known location."""
    station_hours = aggregate_station_hours(readings).join(stations, "station_id")
    return station_hours.select("data_hour", *stations.drop("capacity").columns, "low")


def find_nearest_stocked_stations(
    readings: DataFrame, station_info: DataFrame, radius_m: float = 1000
) -> DataFrame:
    """For each hour in which a station ran empty, find the nearest one that had bikes all hour.

    Uses an expanding ring search in which each ring joins only unresolved site-hours to stocked
    sites. Candidate pairs are aggregated to the nearest one without being materialized.
    """
    stations = get_station_locations(station_info)
    search_keys = ["site", "data_hour"]
    candidate_struct = F.struct(
        "micrometres",
        F.col("first.station_id").alias("alternative_id"),
        "distance_m",
        F.col("first.low").alias("alternative_bikes"),
    )
    with ScratchWorkspace(readings.sparkSession, "nearest") as workspace:
        hourly_min_bikes = workspace.keep(_get_hourly_min_bikes(readings, stations))
        empty_stations = hourly_min_bikes.filter(F.col("low") == 0)
        stocked_sites = all_stocked_sites = workspace.keep(
            hourly_min_bikes.filter(F.col("low") >= 1)
            .groupBy("data_hour", F.col("site").alias("other_site"))
            .agg(F.min(F.struct("station_id", "low")).alias("first"))
        )
        unresolved, match_dfs = empty_stations.select(*search_keys).distinct(), []
        for ring in proximity.build_search_rings(
            stations.select("site").distinct(), radius_m
        ):
            if match_dfs:
                match_dfs[-1] = workspace.keep(match_dfs[-1])
                unresolved = workspace.keep(
                    unresolved.join(match_dfs[-1], search_keys, "left_anti")
                )
                unresolved_hours = unresolved.select("data_hour").distinct()
                stocked_sites = all_stocked_sites.join(
                    unresolved_hours, "data_hour", "left_semi"
                )
            candidates = ring.links(unresolved, stocked_sites, ["data_hour"])
            match_dfs.append(
                candidates.groupBy(*search_keys).agg(
                    F.min(candidate_struct).alias("choice")
                )
            )
        nearest = empty_stations.join(
            reduce(DataFrame.unionByName, match_dfs), search_keys, "left"
        ).select(
            "station_id",
            "data_hour",
            "choice.alternative_id",
            "choice.distance_m",
            "choice.alternative_bikes",
        )
        return materialize(nearest, "nearest")


def match_rebalancing_pairs(
    readings: DataFrame,
    station_info: DataFrame,
    radius_m: float = 1000,
    min_donor_bikes: int = 15,
) -> DataFrame:
    """Greedily match empty stations one-to-one with well-stocked donors per hour, closest first.

    Stations at the same site are paired in id order without generating candidate pairs. The rest
    are matched in expanding rings. This gives the same result as a single greedy pass, but
    stations that are already matched generate no candidates in the wider rings.
    """
    stations = get_station_locations(station_info)
    has_empty = F.col("station_id").isNotNull()
    has_donor = F.col("donor_id").isNotNull()
    columns = ["data_hour", "station_id", "donor_id", "distance_m", "donor_bikes"]
    with ScratchWorkspace(readings.sparkSession, "rebalancing") as workspace:
        hourly_min_bikes = workspace.keep(
            _get_hourly_min_bikes(readings, workspace.keep(_assign_blocks(stations)))
        )
        aligned = workspace.keep(
            _align_empty_and_donor_stations(hourly_min_bikes, min_donor_bikes)
        )
        pair_dfs = [
            aligned.filter(has_empty & has_donor).withColumn("distance_m", F.lit(0.0))
        ]
        unmatched_empty = aligned.filter(~has_donor).select(
            "data_hour", "site", "station_id"
        )
        unmatched_donors = aligned.filter(~has_empty).select(
            "data_hour", F.col("site").alias("other_site"), "donor_id", "donor_bikes"
        )
        for ring in proximity.build_search_rings(
            stations.select("site").distinct(), radius_m
        ):
            if len(pair_dfs) > 1:
                unmatched_empty = workspace.keep(
                    unmatched_empty.join(
                        pair_dfs[-1], ["data_hour", "station_id"], "left_anti"
                    )
                )
                unmatched_donors = workspace.keep(
                    unmatched_donors.join(
                        pair_dfs[-1], ["data_hour", "donor_id"], "left_anti"
                    )
                )
            candidates = ring.links(
                unmatched_empty, unmatched_donors, ["data_hour"]
            ).select(*columns, "micrometres")
            pair_dfs.append(
                graphs.greedy_matching(
                    candidates, "data_hour", "station_id", "donor_id", "micrometres"
                )
            )
        all_pairs = reduce(
            DataFrame.unionByName, (df.select(*columns) for df in pair_dfs)
        )
        return materialize(all_pairs, "pairs")


def _assign_blocks(stations: DataFrame) -> DataFrame:
    """Add a ``block`` id by range partitioning, so blocks are balanced and in id order per site."""
    partitioned = stations.repartitionByRange(
        get_shuffle_partitions(stations.sparkSession), "site", "station_id"
    )
    return partitioned.withColumn("block", F.spark_partition_id())


def _rank_within_site(hourly_min_bikes: DataFrame) -> DataFrame:
    """Rank stations by id within each site and hour, without sorting a whole site in one task."""
    site_keys = ["data_hour", "site"]
    block_keys = ["data_hour", "site", "block"]
    preceding_count = F.sum("count").over(
        Window.partitionBy(*site_keys).orderBy("block")
    ) - F.col("count")
    block_offsets = (
        hourly_min_bikes.groupBy(*block_keys)
        .count()
        .select(*block_keys, preceding_count.alias("ahead"))
    )
    rank_in_block = F.row_number().over(
        Window.partitionBy(*block_keys).orderBy("station_id")
    )
    ranked = hourly_min_bikes.withColumn("place", rank_in_block).join(
        block_offsets, block_keys
    )
    return ranked.withColumn("turn", F.col("ahead") + F.col("place"))


def _align_empty_and_donor_stations(
    hourly_min_bikes: DataFrame, min_donor_bikes: int
) -> DataFrame:
    """Full outer join empty stations to donors on hour, site and rank by station id."""
    empty_stations = _rank_within_site(
        hourly_min_bikes.filter(F.col("low") == 0)
    ).select("data_hour", "site", "station_id", "turn")
    donors = _rank_within_site(
        hourly_min_bikes.filter(F.col("low") >= min_donor_bikes)
    ).select(
        "data_hour",
        "site",
        F.col("station_id").alias("donor_id"),
        F.col("low").alias("donor_bikes"),
        "turn",
    )
    return empty_stations.join(donors, ["data_hour", "site", "turn"], "full")
