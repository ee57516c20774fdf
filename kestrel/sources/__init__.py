"""Readers of raw tables and text, and writers of reports and typed tables."""
