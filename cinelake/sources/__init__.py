"""Where data comes from and goes to: input tables, raw files, sinks, catalog, run log."""
