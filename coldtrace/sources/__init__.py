"""Readers for the cold-store tables and landed CSV lines, and writers for results."""
