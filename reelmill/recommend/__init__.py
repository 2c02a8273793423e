"""Collaborative filtering: training, evaluation and serving of recommendations."""
