"""Fitted models. Spark aggregates the data; only a few sums or centroids reach the driver."""
