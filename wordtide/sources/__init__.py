"""Readers and writers: tables, text files, zip archives, objects, models, streams."""
