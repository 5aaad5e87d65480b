"""Every job by name, for the command line and the tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rigsense.plans import anomalies, features, fleet, landing, maintenance, quality, risk, sketches, streams, warehouse

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # Feature table and its building blocks.
    "equipment_features": features.equipment_features,
    "hourly_log_means": features.hourly_log_means,
    "hourly_vibration_mean": features.hourly_vibration_mean,
    "daily_log_means": features.daily_log_means,
    "align_feeds": features.align_feeds,
    "forward_fill_features": features.forward_fill_features,
    "fill_counts": features.fill_counts,
    "temperature_baseline": features.temperature_baseline,
    "one_sided_hours": features.one_sided_hours,
    "equipment_features_daily": features.equipment_features_daily,
    "features_for_date_range": features.features_for_date_range,
    "readings_with_vibration": features.readings_with_vibration,
    # Anomaly reports.
    "temperature_anomaly_hours": anomalies.temperature_anomaly_hours,
    "vibration_anomalies": anomalies.vibration_anomalies,
    "metric_anomalies": anomalies.metric_anomalies,
    "guarded_temperature_scores": anomalies.guarded_temperature_scores,
    "anomaly_counts_per_machine": anomalies.anomaly_counts_per_machine,
    "anomaly_episodes": anomalies.anomaly_episodes,
    "top_temperature_deviations": anomalies.top_temperature_deviations,
    "rolling_daily_temperature": anomalies.rolling_daily_temperature,
    "temp_vibration_correlation": anomalies.temp_vibration_correlation,
    "machine_daily_summary": anomalies.machine_daily_summary,
    "fleet_hourly_overview": anomalies.fleet_hourly_overview,
    "vibration_anomaly_episodes": anomalies.vibration_anomaly_episodes,
    "slow_drift_alerts": anomalies.slow_drift_alerts,
    # Fleet and registry reports.
    "features_with_equipment": fleet.features_with_equipment,
    "site_daily_anomalies": fleet.site_daily_anomalies,
    "equipment_type_baselines": fleet.equipment_type_baselines,
    "silent_machines": fleet.silent_machines,
    "site_daily_activity": fleet.site_daily_activity,
    "unknown_equipment_ids": fleet.unknown_equipment_ids,
    "latest_machine_status": fleet.latest_machine_status,
    "firmware_versions": fleet.firmware_versions,
    "site_local_daily_summary": fleet.site_local_daily_summary,
    "firmware_anomaly_rates": fleet.firmware_anomaly_rates,
    "fleet_report_by_level": fleet.fleet_report_by_level,
    # Maintenance.
    "failure_warning_lead_times": maintenance.failure_warning_lead_times,
    "anomaly_threshold_backtest": maintenance.anomaly_threshold_backtest,
    "weekly_reliability_report": maintenance.weekly_reliability_report,
    "machine_health_summary": maintenance.machine_health_summary,
    "repair_aware_anomalies": maintenance.repair_aware_anomalies,
    "failure_risk_scores": risk.failure_risk_scores,
    # Data quality.
    "quarantine_sensor_logs": quality.quarantine_sensor_logs,
    "quarantine_vibration_readings": quality.quarantine_vibration_readings,
    "late_arrivals": quality.late_arrivals,
    "duplicate_readings": quality.duplicate_readings,
    "conflicting_readings": quality.conflicting_readings,
    "reading_null_rates": quality.reading_null_rates,
    "reading_completeness": quality.reading_completeness,
    "flat_sensor_hours": quality.flat_sensor_hours,
    "hourly_reading_extremes": quality.hourly_reading_extremes,
    "operating_sessions": quality.operating_sessions,
    "telemetry_gaps": quality.telemetry_gaps,
    # Scans, landing and compaction.
    "scan_sensor_logs": landing.scan_sensor_logs_job,
    "scan_vibration_readings": landing.scan_vibration_readings_job,
    "land_sensor_logs_json": landing.land_sensor_logs_json,
    "land_vibration_csv": landing.land_vibration_csv,
    "compact_raw_to_parquet": landing.compact_raw_to_parquet,
    # Sketches.
    "approx_vibration_percentiles": sketches.approx_vibration_percentiles,
    "approx_temperature_quantiles": sketches.approx_temperature_quantiles,
    "approx_active_machines_per_day": sketches.approx_active_machines_per_day,
    # Warehouse.
    "refresh_features": warehouse.refresh_features,
    "upsert_features": warehouse.upsert_features,
    "upsert_change_counts": warehouse.upsert_change_counts_report,
    "load_row_counts": warehouse.load_row_counts,
    "replace_staging_features": warehouse.replace_staging_features,
    "incremental_refresh_machines": warehouse.incremental_refresh_machines,
    "target_key_duplicates": warehouse.target_key_duplicates,
    "target_reconciliation": warehouse.target_reconciliation,
    "new_anomaly_alerts": warehouse.new_anomaly_alerts,
    "refresh_and_report": warehouse.refresh_and_report,
    "feature_change_feed": warehouse.feature_change_feed,
    # Streaming.
    "streaming_hourly_log_means": streams.streaming_hourly_log_means,
    "streaming_hourly_vibration_mean": streams.streaming_hourly_vibration_mean,
    "streaming_rollup_upsert": streams.streaming_rollup_upsert,
    "streaming_quarantine": streams.streaming_quarantine,
}
