"""Readers for postings, feed messages and CSV exports, and report writers."""
