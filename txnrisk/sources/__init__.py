"""Readers and writers for the tables, topics and logs the jobs use."""
