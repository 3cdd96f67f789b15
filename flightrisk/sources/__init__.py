"""Readers and writers: raw tables, landed source files, layer storage, upserts."""
