"""Readers: domain tables with declared schemas, files, databases, JSON payloads."""
