"""Registry of the jobs exposed by the CLI, grouped by domain."""

from fleetwatt.plans.charging import (
    availability,
    battery,
    custom_rules,
    efficiency,
    errors,
    night,
    readings,
    sessions,
)
from fleetwatt.plans.charging.cycle_depths import battery_cycle_depths
from fleetwatt.plans.charging.daily_run import charging_daily_run
from fleetwatt.plans.charging.load_profile import charging_load_profile
from fleetwatt.plans.energy import billing, indicators, meters, prices, substations
from fleetwatt.plans.extracts import database, plain
from fleetwatt.plans.fares import archives, demand, flows, reach, stops
from fleetwatt.plans.finance import cash, fixed_assets, ledgers, reporting, statements
from fleetwatt.plans.maintenance import (
    assets,
    budgets,
    costs,
    downtime,
    lots,
    oil,
    procurement,
    reliability,
    roster,
    stock,
    tire_run,
    tire_workshop,
    tires,
    valuation,
    warranty,
    work_orders,
)
from fleetwatt.plans.maintenance.daily_run import maintenance_daily_run
from fleetwatt.plans.monitoring import audit, control, integrity, schedule
from fleetwatt.plans.operations import (
    accidents,
    duty_days,
    incidents,
    running_times,
    schedules,
    trips,
)
from fleetwatt.plans.people import (
    absence_rates,
    addresses,
    attendance,
    dispatch_absences,
    payroll,
    workforce,
)
from fleetwatt.plans.people.cases import disciplinary_cases, work_accidents_load
from fleetwatt.plans.people.eligibility import driver_eligibility_audit
from fleetwatt.plans.quality import (
    breakdowns,
    cases,
    code_model,
    exports,
    history,
    indices,
    infractions,
    scorecard,
)
from fleetwatt.plans.quality.daily_run import quality_daily_run
from fleetwatt.plans.telemetry import (
    activity,
    frames,
    latency,
    ridership,
    route_signs,
    safety,
    trace,
)
from fleetwatt.plans.telemetry.daily_run import telemetry_daily_run
from fleetwatt.streaming import chargers, fares, polls, resends, silences, telemetry
from fleetwatt.streaming.charge_events import stream_charge_events
from fleetwatt.streaming.incidents import stream_incident_restatement

JOBS = {
    "Telemetry": (
        telemetry_daily_run,
        frames.telemetry_staging,
        activity.vehicle_timeline,
        activity.activity_compaction,
        latency.telemetry_latency_stats,
        latency.coverage_shadows,
        latency.approx_latency_quantiles,
        safety.safety_events,
        safety.driver_burst_summary,
        ridership.stop_ridership,
        route_signs.route_sign_mismatches,
        trace.vehicle_state_trace,
        trace.route_charge_use,
    ),
    "Operations": (
        schedules.schedule_load,
        duty_days.driver_duty_days,
        schedules.service_deviations,
        trips.trip_cycle_times,
        trips.operating_hours,
        running_times.trip_duration_model,
        accidents.accident_locations,
        incidents.driver_incident_refresh,
    ),
    "Fares": (
        archives.pending_archive_links,
        archives.zipped_taps_ingest,
        demand.fare_demand_load,
        demand.vehicle_line_ridership,
        reach.approx_fare_reach,
        stops.busiest_stops,
        flows.passenger_flows,
    ),
    "Charging": (
        charging_daily_run,
        sessions.charging_sessions_load,
        sessions.session_bus_energy,
        sessions.charge_targets,
        charging_load_profile,
        efficiency.vehicle_efficiency,
        efficiency.approx_efficiency_band,
        efficiency.route_consumption,
        battery.battery_health,
        battery_cycle_depths,
        errors.charger_error_log,
        errors.charger_incidents,
        errors.charger_fault_actions,
        availability.charger_availability,
        readings.charge_reading_fusion,
        night.night_charge_state,
        custom_rules.caller_function_jobs,
    ),
    "Energy": (
        prices.market_prices_load,
        prices.effective_spot_price,
        meters.hourly_meter_load,
        billing.hourly_energy_cost,
        billing.energy_accrual,
        substations.substation_consumption,
        indicators.macro_indicators_load,
        indicators.price_report_series,
    ),
    "Service quality": (
        quality_daily_run,
        exports.latest_case_exports,
        cases.case_stage_merge,
        history.case_review_history,
        breakdowns.breakdown_details,
        infractions.infraction_labels,
        code_model.infraction_code_model,
        indices.scorecard_inputs,
        indices.onboard_system_inputs,
        indices.quality_indices,
        scorecard.service_scorecard,
    ),
    "Maintenance": (
        maintenance_daily_run,
        assets.fleet_dimension,
        assets.meter_readings_load,
        assets.meter_status,
        assets.maintenance_forecast,
        work_orders.work_order_facts,
        work_orders.work_order_costs,
        costs.work_order_tree_costs,
        costs.vehicle_cost_per_km,
        budgets.fleet_budget_variance,
        stock.stock_usage,
        stock.stock_reservations,
        valuation.stock_ledger,
        lots.stock_lot_usage,
        stock.inventory_snapshot,
        procurement.purchase_request_status,
        procurement.procurement_lead_times,
        procurement.vendor_delivery_performance,
        downtime.fleet_downtime,
        reliability.fleet_reliability,
        tire_run.tire_daily_run,
        tires.tire_records_load,
        tires.tire_durability,
        tires.tire_renewal,
        tire_workshop.tire_workshop_load,
        oil.oil_analysis,
        warranty.warranty_claims,
        roster.shift_roster,
    ),
    "People": (
        workforce.employee_dimension,
        workforce.workforce_profile,
        workforce.employee_dependants,
        workforce.current_licences,
        driver_eligibility_audit,
        addresses.address_geocodes,
        attendance.attendance_ledger,
        absence_rates.workforce_absence_rates,
        attendance.absence_history,
        dispatch_absences.driver_absences_load,
        payroll.overtime_lines,
        payroll.vacation_liability,
        disciplinary_cases,
        work_accidents_load,
    ),
    "Finance": (
        ledgers.account_tree,
        ledgers.ledger_dimensions,
        reporting.report_mappings,
        reporting.ledger_facts,
        statements.financial_statements,
        cash.cash_budget,
        fixed_assets.fixed_asset_consolidation,
    ),
    "Plain extracts": (
        plain.plain_table_loads,
        database.database_reload,
        database.publish_table,
    ),
    "Monitoring": (
        schedule.load_freshness,
        schedule.expected_loads,
        control.last_process_runs,
        audit.table_sizes,
        audit.warehouse_sizes,
        audit.missing_load_days,
        integrity.failed_downloads,
        integrity.foreign_key_audit,
    ),
    "Streams": (
        telemetry.stream_latency,
        telemetry.stream_latest_reading,
        resends.stream_frame_dedup,
        silences.stream_silent_buses,
        fares.stream_tap_ingest,
        chargers.stream_session_dedup,
        chargers.stream_charger_incidents,
        polls.stream_charge_state,
        stream_charge_events,
        polls.low_charge_alerts,
        stream_incident_restatement,
    ),
}
