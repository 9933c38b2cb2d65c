"""Reusable query patterns: materialized intermediate tables, frontier search and global row numbering."""
