"""Checks to run before and after masking, purging and loading."""
