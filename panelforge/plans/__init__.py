"""Factor catalogue and the jobs that compute and store factor sets."""
