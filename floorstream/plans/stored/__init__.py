"""Auditing and maintaining existing documents."""
