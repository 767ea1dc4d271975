"""Process a viewer panel's streaming history and backfill its missing ids."""
