"""Relational operators: staging, marts, reports and data-quality checks."""
