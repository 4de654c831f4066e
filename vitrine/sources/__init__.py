"""Readers and writers: the raw click log, stage tables and tracker tables."""
