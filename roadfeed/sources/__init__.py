"""Readers with declared schemas, request builders and executor-side fetch jobs."""
