"""Feature encoding, oversampling, boosted-tree models, tuning and metrics."""
