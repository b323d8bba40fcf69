"""Sources and sinks: input feeds, journal directories, stored tables and scratch storage."""
