"""Incrementally updated tables that can recover from a failure at any point in a run."""
