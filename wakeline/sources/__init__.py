"""Readers and writers for input tables, the message log, the history table and published views."""
