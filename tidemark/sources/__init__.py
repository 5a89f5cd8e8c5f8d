"""Readers and writers: input tables, message logs, lakehouse tables."""
