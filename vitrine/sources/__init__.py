"""Sources and sinks: raw CSV exports in, staging and warehouse tables and a database out."""
