"""Replay stored deliveries from a data directory through the production jobs in a sandbox lake.

Rows are written to files and landed incrementally, as the shop would deliver them. None are added, modified or dropped.
"""
