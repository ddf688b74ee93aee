"""Registry of queries by name. Each takes a SparkSession and a data directory and returns a DataFrame."""

from roadtoll.analyses import (
    areas,
    delivered,
    positions,
    road_users,
    severity,
    timeline,
)
from roadtoll.models import (
    forecast,
    rank_intervals,
    risk_factors,
    severity_models,
    speed_limits,
    typology,
    zones,
)
from roadtoll.plans import (
    batch,
    bronze,
    flat_tables,
    gold,
    revisions,
    silver,
    update,
    years,
)
from roadtoll.quality import consistency, drift, profiling, repairs, timeliness
from roadtoll.streaming import (
    delivery_totals,
    live_reports,
    messages,
    silver_updates,
    time_windows,
)

SECTIONS = {
    "Whole batch job": [
        batch.batch_run,
        batch.batch_restart,
        delivered.silver_analyses,
    ],
    "Delivered files": [
        bronze.bronze_header_check,
        bronze.bronze_load,
        bronze.bronze_accidents,
        bronze.bronze_persons_trimmed,
        bronze.bronze_cell_errors,
    ],
    "Clean tables": [
        silver.silver_accidents,
        silver.silver_roads,
        silver.silver_vehicles,
        silver.silver_persons,
        silver.silver_build,
        silver.rejected_rows,
        silver.department_extract,
        flat_tables.person_wide_table,
        flat_tables.accident_outcomes,
        flat_tables.feed_export,
    ],
    "Reports": [
        gold.severity_by_weather,
        gold.road_type_profile,
        gold.department_ranking,
        gold.hour_profile,
        gold.weekday_profile,
        gold.weekday_hour_cross,
        gold.department_road_counts,
        gold.department_road_counts_broadcast,
        gold.department_weather_mean,
        gold.top_departments,
    ],
    "Later deliveries and corrections": [
        update.update_run,
        years.year_append,
        revisions.revision_merge,
        revisions.revision_history,
        revisions.toll_as_published,
        revisions.gold_refresh,
    ],
    "Audits": [
        profiling.column_profile,
        profiling.accident_field_audit,
        profiling.code_validation,
        profiling.key_skew_report,
        profiling.approx_heavy_keys,
        consistency.referential_integrity,
        consistency.duplicate_conflicts,
        consistency.person_funnel,
        drift.delivery_drift,
        repairs.coordinate_repairs,
        repairs.department_code_repairs,
        timeliness.approx_delay_quantiles,
        timeliness.feed_nowcast,
        timeliness.severity_transitions,
    ],
    "Severity and road users": [
        severity.road_profile_by_accident,
        severity.severity_by_factor,
        severity.severity_cube,
        severity.factor_association,
        severity.weather_adjusted_risk,
        severity.fatal_factor_patterns,
        road_users.vehicle_category_toll,
        road_users.collision_matrix,
        road_users.victim_age_profile,
        road_users.safety_equipment_effect,
    ],
    "Time": [
        timeline.yearly_trend,
        timeline.accident_slot_grid,
        timeline.daily_series,
        timeline.abnormal_days,
    ],
    "Places": [
        areas.region_death_rates,
        areas.commune_fatal_shares,
        areas.street_ranking,
        areas.road_black_spots,
        areas.approx_distinct_sites,
        positions.coordinate_outliers,
        positions.grid_density,
        positions.repeat_site_accidents,
        positions.hotspot_clusters,
        positions.double_report_groups,
    ],
    "Models": [
        risk_factors.multiplicative_risk_fit,
        severity_models.fatality_model,
        severity_models.severity_imputation,
        speed_limits.speed_limit_imputation,
        forecast.daily_forecast,
        typology.accident_typology,
        zones.patrol_zones,
        rank_intervals.department_rank_uncertainty,
    ],
    "Streams": [
        live_reports.stream_run,
        live_reports.stream_by_department,
        live_reports.stream_by_weather,
        live_reports.stream_restart,
        live_reports.stream_seeded_ranking,
        live_reports.stream_distinct_accidents,
        time_windows.stream_hourly_windows,
        time_windows.stream_sliding_week,
        time_windows.stream_daily_upsert,
        time_windows.stream_surge_alerts,
        messages.stream_dedup,
        messages.stream_accident_state,
        messages.stream_report_bursts,
        messages.stream_outcome_join,
        silver_updates.stream_clean_persons,
        silver_updates.stream_revision_merge,
        delivery_totals.stream_delivery_run,
    ],
}

QUERIES = {query.__name__: query for section in SECTIONS.values() for query in section}
