"""Batch jobs that create and maintain stored tables."""
