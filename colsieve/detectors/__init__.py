"""PII detectors for text columns and their configuration."""
