"""Readers and writers: folder trees, images, archives, networks, Parquet tables and wide CSV."""
