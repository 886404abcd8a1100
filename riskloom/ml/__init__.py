"""Fraud classifiers and model-based imputers, built on MLlib."""
