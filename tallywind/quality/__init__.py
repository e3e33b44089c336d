"""Data quality: declarative checks on models, and validation and profiling of raw feeds."""
