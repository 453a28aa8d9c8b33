"""Readers and writers: news text files, tables, index and count text formats."""
