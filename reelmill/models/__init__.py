"""Scoring, record linkage and prediction models built from the film tables."""
