"""Readers and writers: report tables and files, topic feeds, run logs."""
