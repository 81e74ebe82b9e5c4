"""Readers for recorded tables, live message streams and uploaded files."""
