"""Data sources and sinks: the remote listing, the landing zone, the store and the archive."""
