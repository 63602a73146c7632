"""Batch jobs that process recorded flight logs and write to an output directory."""
