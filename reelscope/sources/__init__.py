"""Sources and sinks: staging exports, CSV files, workbooks, JDBC, the snapshot store and catalog."""
