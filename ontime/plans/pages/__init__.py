"""Parse fetched HTML pages into rows."""
