"""Relational operations that stay distributed across the cluster under heavy key skew."""
