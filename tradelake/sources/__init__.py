"""Readers and writers: delimited text, XML feeds and documents, catalog tables, clustered layouts."""
