"""Asset reference data: name history, identity and supply."""
