"""Readers and writers: raw tables, CSV export files, the lake and the warehouse."""
