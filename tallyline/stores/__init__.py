"""Persistent tables that are updated incrementally across runs."""
