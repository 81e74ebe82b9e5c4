"""Routing of the raw stream by floor."""
