"""Data quality: source profiling, pre-write model validation and audits of build assumptions."""
