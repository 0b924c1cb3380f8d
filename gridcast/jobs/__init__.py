"""Batch jobs that read inputs, write tables to an output folder and are safe to rerun."""
