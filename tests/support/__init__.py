"""Synthetic test data, assertion helpers and a brute-force reference warehouse."""
