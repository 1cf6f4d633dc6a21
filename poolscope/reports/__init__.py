"""Reports on pools, tokens and markets, computed from history."""
