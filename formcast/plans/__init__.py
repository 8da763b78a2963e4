"""Composed jobs: history build, feature table, evaluation and prediction."""
