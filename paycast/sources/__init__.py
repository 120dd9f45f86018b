"""Sources and sinks: Parquet tables, CSV exports, keyed logs, model artefacts, reports."""
