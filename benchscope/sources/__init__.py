"""Sources and sinks: table readers, versioned datasets, reports and JDBC."""
