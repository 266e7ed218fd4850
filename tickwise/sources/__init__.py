"""Readers and writers at the edges of the plans: tables, quote replies, stage files, the quote service."""
