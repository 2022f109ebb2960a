"""Sources and sinks: input tables, inbox files and the versioned table store."""
