"""Readers: landing tables with declared schemas, uploaded CSV lines, mart files."""
