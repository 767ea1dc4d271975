"""Exchange rates: polled quotes and the weekly history."""
