"""Streaming jobs that watch a directory and process files as they arrive."""
