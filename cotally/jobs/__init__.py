"""Idempotent batch jobs that read input paths and write to an output directory."""
