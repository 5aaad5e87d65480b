"""Sources and sinks: lake tables, raw landing formats, versioned tables."""
from rigsense.sources.tables import (log_readings, read_equipment, read_feature_target,
                                     read_maintenance_events,
                                     read_sensor_logs, read_sites, read_table,
                                     read_vibration_readings, scan_sensor_logs,
                                     scan_vibration_readings, table_path, vibration_readings)
from rigsense.sources.versioned import PartitionVersions, VersionedTable, point_table, reload_table

__all__ = [
    "PartitionVersions", "VersionedTable", "log_readings",
    "read_equipment",
    "read_feature_target", "read_maintenance_events", "read_sensor_logs", "read_sites", "read_table",
    "read_vibration_readings", "point_table", "reload_table", "scan_sensor_logs", "scan_vibration_readings",
    "table_path", "vibration_readings",
]
