"""Readers for input tables and feed documents, and storage for results."""
