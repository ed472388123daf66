"""Classifiers, evaluation metrics, and model comparison experiments."""
