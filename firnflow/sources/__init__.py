"""Readers for stored tables and field workbooks."""
