"""Sources and sinks: table scans, file ingest, stored tables and views."""
