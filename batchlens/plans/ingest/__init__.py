"""Ingestion of incoming files and live messages into validated, typed tables."""
