"""Batch jobs that load and maintain the lake, from the landing folder through to gold."""
