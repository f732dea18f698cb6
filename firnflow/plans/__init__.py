"""End-to-end batch jobs, from reading inputs to writing outputs."""
