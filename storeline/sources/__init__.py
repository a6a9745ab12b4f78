"""Scans of feeds, delivery folders, CSV files, warehouse tables and the event topic."""

from storeline.sources.events import event_source, kafka_options, message_file_source
from storeline.sources.feeds import (
    csv_scan_inferred, csv_scan_schema, latest_drop, latest_drop_in_folder,
    latest_drop_scan, read_input_table, table_scan,
)

__all__ = [
    "event_source", "kafka_options", "message_file_source",
    "latest_drop", "latest_drop_in_folder", "latest_drop_scan",
    "read_input_table", "table_scan",
]
