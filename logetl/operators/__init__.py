"""Filters, routing and the per-store log parsers."""
