"""Readers and writers: raw invoice tables, CSV exports and the stored warehouse."""
