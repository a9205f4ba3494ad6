"""Readers of raw inputs and the reader/writer of stored tables."""
