"""Readers and writers for feeds, reports and the stored warehouse."""
