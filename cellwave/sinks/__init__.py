"""Table sinks that overwrite, append or upsert without exposing partial writes."""
