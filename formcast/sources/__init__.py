"""Readers and writers: stored API responses, the history CSV and output tables."""
