"""Sources and sinks: warehouse tables, landed responses, CSV snapshots, bundles."""
