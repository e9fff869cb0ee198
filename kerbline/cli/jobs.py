"""The jobs that work on a data folder with the input tables. Each takes a session and that folder."""

from kerbline.cdc import audits, bronze, changes, polling, silver, snapshots
from kerbline.dimensions import drivers, revenue
from kerbline.graph import communities, hops, model, paths, rank, traversals
from kerbline.graph import load as graph_load
from kerbline.lake import layouts, scans, sorted_table
from kerbline.loads import backfill, corrections, hourly
from kerbline.sources import inventory
from kerbline.spatial import counts, layers, pieces, raster, sampling, simplify
from kerbline.streaming import consumers, lateness, log_reports, publish, windows
from kerbline.streaming import events as log_events
from kerbline.trips import (
    activity,
    events,
    fares,
    join_plans,
    load,
    profiles,
    quality,
    raw,
)

JOBS = (
    # Trips
    load.load_trips_table,
    raw.normalise_trips,
    raw.enrich_raw_trips,
    raw.raw_zone_summary,
    quality.trip_quality_checks,
    quality.repeated_raw_trips,
    events.export_trip_events,
    events.number_all_trip_events,
    activity.zone_week_stats,
    activity.zone_trips_on_day,
    activity.daily_distinct_counts,
    activity.approx_distinct_by_zone,
    activity.driver_totals,
    activity.latest_trip_per_driver,
    fares.fares_by_city,
    fares.fares_by_licence,
    fares.hot_and_tail_fares,
    fares.trips_with_drivers,
    fares.trips_without_driver,
    profiles.predicate_selectivity,
    profiles.hot_drivers,
    profiles.key_skew_report,
    profiles.approx_hot_keys,
    join_plans.join_plan_report,
    join_plans.stage_straggler_report,
    # The lake
    inventory.input_table_sizes,
    layouts.lake_layouts,
    layouts.two_level_layout,
    sorted_table.write_sorted_lake,
    scans.layout_scan_report,
    scans.sort_order_scan_report,
    scans.raw_column_bytes_read,
    # Loads
    hourly.hourly_trip_load,
    hourly.overlapping_interval_load,
    backfill.hourly_backfill,
    corrections.upsert_trip_corrections,
    corrections.insert_missing_trips,
    # The change feed
    bronze.cdc_bronze_history,
    silver.cdc_silver_merge,
    changes.cdc_state_as_of,
    changes.current_fares_by_city,
    audits.copy_divergence,
    audits.replica_freshness,
    audits.cdc_feed_gaps,
    snapshots.snapshot_time_travel,
    snapshots.expire_snapshots,
    polling.high_water_mark_ingest,
    # The driver dimension
    drivers.driver_dimension_merge,
    drivers.driver_dimension_type1_phone,
    drivers.dimension_version_check,
    revenue.trips_as_valid,
    revenue.revenue_by_city_both_ways,
    revenue.revenue_moved_between_cities,
    revenue.boundary_double_counts,
    revenue.closed_period_check,
    # The event log
    log_events.trip_log_parse,
    windows.city_fares_stream,
    windows.raw_trips_to_city_windows,
    publish.city_fares_topic_publish,
    lateness.event_disorder_profile,
    lateness.watermark_delay_tradeoff,
    consumers.log_replay,
    log_reports.consumer_lag,
    log_reports.partition_key_balance,
    log_reports.compact_trip_log,
    # The route graph
    graph_load.route_graph_load,
    graph_load.airport_nodes_load,
    graph_load.airline_nodes_load,
    model.unresolved_routes,
    model.connected_pairs,
    hops.direct_destinations,
    hops.one_connection_destinations,
    hops.two_hop_reach,
    hops.same_carrier_connections,
    paths.shortest_route,
    paths.legs_from_origin,
    paths.fewest_stops_routes,
    traversals.stored_graph_traversals,
    rank.top_airports_by_pagerank,
    rank.top_airports_by_degree,
    rank.ranking_disagreement,
    rank.airport_rank_write_back,
    communities.airport_communities,
    communities.community_countries,
    # Zones and points
    layers.zone_shapes_load,
    layers.zone_extent_check,
    layers.points_in_converted_zones,
    counts.points_per_zone,
    counts.assign_points_to_zones,
    counts.box_candidate_fanout,
    raster.approx_points_per_zone,
    pieces.subdivide_zones,
    simplify.simplified_zone_shift,
    sampling.generate_pickup_points,
    sampling.point_truth_check,
)
