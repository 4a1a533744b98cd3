"""Readers and writers: files, message topics, tables and dead letters."""
