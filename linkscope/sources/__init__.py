"""Sources and sinks: input tables, the fetch snapshot and the page store."""
