"""Sources and sinks: export readers, lake layers and publishing by name."""
