"""Data quality audits for the source, the archive and the store."""
