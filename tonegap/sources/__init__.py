"""Typed readers for the raw inputs and landed payloads."""
