"""Batch jobs that load deliveries and maintain the published tables."""
