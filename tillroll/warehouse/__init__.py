"""The persisted star schema and the loads that keep it up to date."""
