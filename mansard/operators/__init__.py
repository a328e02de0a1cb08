"""Standalone ``DataFrame``-to-``DataFrame`` transformations."""
