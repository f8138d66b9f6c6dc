"""Sources: the stop tables in Parquet and raw export text files."""

from incident_analytics.sources.export_text import (
    import_export_files, number_lines, number_tagged_lines, read_export_files, tag_lines,
)
from incident_analytics.sources.tables import (
    read_state_probes, read_stop_lines, read_stops, read_table, table_path, write_table,
)

__all__ = [
    "import_export_files", "number_lines", "number_tagged_lines", "read_export_files",
    "read_state_probes", "read_stop_lines", "read_stops", "read_table", "table_path",
    "tag_lines", "write_table",
]
