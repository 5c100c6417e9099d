"""Readers and writers: landed tables, JSON dumps, and the HTTP feed."""
