"""Jobs that load, merge and export tables. Each is idempotent and safe to rerun after an interruption."""
