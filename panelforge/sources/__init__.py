"""Raw market feeds, their clean panels, and the partitioned factor store."""
