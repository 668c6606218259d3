"""Boosted-tree classifiers: training, persistence, scoring and the model registry."""
