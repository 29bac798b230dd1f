"""Registry of the analyses that run on a data directory, indexed by topic and by name."""

from layover.jobs.history import (
    archive_quarantine,
    history_backfill,
    road_csv_ingest,
    subway_json_ingest,
)
from layover.jobs.lake import lake_ingest
from layover.jobs.reissues import monthly_refresh
from layover.jobs.releases import release_append
from layover.jobs.report_history import bus_report_history
from layover.jobs.route_months import route_month_refresh
from layover.jobs.warehouse import (
    warehouse_append_load,
    warehouse_load,
    workbook_warehouse_load,
)
from layover.jobs.workbooks import (
    unreadable_workbooks,
    workbook_ingest,
    workbook_selection,
    workbook_year_refresh,
)
from layover.models.delay_length import delay_minutes_model, route_cause_effects
from layover.models.forecast import daily_incident_forecast
from layover.models.late_reports import late_report_projection
from layover.models.long_delays import long_delay_risk
from layover.models.route_profiles import route_profile_clusters
from layover.plans.dashboard.causes import root_cause_code, root_cause_incident
from layover.plans.dashboard.hotspots import (
    hotspot_locations,
    hotspot_stations,
    location_heat_map,
)
from layover.plans.dashboard.scorecards import (
    dashboard_totals,
    direction_totals,
    line_totals,
    route_totals,
)
from layover.plans.dashboard.sketches import (
    approx_delay_quantiles,
    approx_distinct_reach,
    approx_frequent_locations,
)
from layover.plans.dashboard.trends import monthly_trend, weekday_hour_profile
from layover.plans.disruptions.episodes import (
    network_disruption_clusters,
    route_disruption_episodes,
)
from layover.plans.disruptions.stations import (
    station_disrupted_minutes,
    subway_knock_on,
)
from layover.plans.places.junctions import interchange_hotspots, intersection_hotspots
from layover.plans.places.resolution import place_name_resolution, resolved_hotspots
from layover.plans.places.spellings import location_spelling_groups
from layover.plans.quality.catalog import (
    csv_header_drift,
    feed_file_catalog,
    schema_report,
)
from layover.plans.quality.completeness import (
    publication_lag,
    repeated_reports,
    reporting_gaps,
)
from layover.plans.quality.domains import road_value_domains, road_value_overlap
from layover.plans.quality.editions import reissue_changes
from layover.plans.quality.fields import (
    field_rule_audit,
    missing_delay_fill,
    null_audit,
)
from layover.plans.quality.row_counts import (
    code_match_audit,
    feed_row_counts,
    nonzero_vehicle_counts,
    rejected_routes,
    row_reconciliation,
    service_type_counts,
)
from layover.plans.routes.causes import top_causes_per_route
from layover.plans.routes.over_time import route_spike_days, route_year_over_year
from layover.plans.routes.severity import route_delay_percentiles, route_headway_impact
from layover.plans.routes.vehicles import vehicle_repeat_incidents
from layover.plans.warehouse.tables import (
    all_delays,
    bus_delays,
    code_lookup,
    preview_all,
    road_delays,
    streetcar_delays,
    subway_delays,
    subway_delays_plain,
)
from layover.streaming.alerts import stream_hotspot_alerts
from layover.streaming.hourly import stream_hourly_delays
from layover.streaming.route_status import stream_route_status
from layover.streaming.station_episodes import stream_station_episodes

ANALYSES_BY_TOPIC = {
    "Warehouse tables": (
        code_lookup,
        bus_delays,
        streetcar_delays,
        subway_delays,
        subway_delays_plain,
        road_delays,
        all_delays,
        preview_all,
    ),
    "Batch jobs": (
        lake_ingest,
        workbook_selection,
        workbook_ingest,
        unreadable_workbooks,
        workbook_year_refresh,
        warehouse_load,
        warehouse_append_load,
        workbook_warehouse_load,
        release_append,
        monthly_refresh,
        route_month_refresh,
        bus_report_history,
        road_csv_ingest,
        subway_json_ingest,
        archive_quarantine,
        history_backfill,
    ),
    "Data quality": (
        feed_file_catalog,
        schema_report,
        csv_header_drift,
        repeated_reports,
        reporting_gaps,
        publication_lag,
        reissue_changes,
        road_value_domains,
        road_value_overlap,
        null_audit,
        field_rule_audit,
        missing_delay_fill,
        feed_row_counts,
        service_type_counts,
        nonzero_vehicle_counts,
        rejected_routes,
        code_match_audit,
        row_reconciliation,
    ),
    "Dashboard": (
        root_cause_incident,
        root_cause_code,
        hotspot_locations,
        hotspot_stations,
        location_heat_map,
        route_totals,
        line_totals,
        direction_totals,
        dashboard_totals,
        approx_delay_quantiles,
        approx_distinct_reach,
        approx_frequent_locations,
        monthly_trend,
        weekday_hour_profile,
    ),
    "Routes and vehicles": (
        top_causes_per_route,
        route_year_over_year,
        route_spike_days,
        route_delay_percentiles,
        route_headway_impact,
        vehicle_repeat_incidents,
    ),
    "Disruptions": (
        route_disruption_episodes,
        network_disruption_clusters,
        station_disrupted_minutes,
        subway_knock_on,
    ),
    "Places": (
        intersection_hotspots,
        interchange_hotspots,
        place_name_resolution,
        resolved_hotspots,
        location_spelling_groups,
    ),
    "Models": (
        route_cause_effects,
        delay_minutes_model,
        daily_incident_forecast,
        late_report_projection,
        long_delay_risk,
        route_profile_clusters,
    ),
    "Streams": (
        stream_hotspot_alerts,
        stream_hourly_delays,
        stream_route_status,
        stream_station_episodes,
    ),
}

ANALYSES = {
    analysis.__name__: analysis
    for analyses in ANALYSES_BY_TOPIC.values()
    for analysis in analyses
}
