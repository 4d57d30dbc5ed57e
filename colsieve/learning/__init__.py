"""Spark ML models trained on human-annotated spans and column labels."""
