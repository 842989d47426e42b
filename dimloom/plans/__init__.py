"""Plans: the visit load assembled from sources and operators, the
configuration that drives it, the snapshot store it commits to, and the jobs
built on it (daily load, retry, history replay, exports)."""
