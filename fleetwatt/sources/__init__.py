"""Readers for source data: extracts, dated files, saved responses and databases.

Every reader takes an explicit schema, which avoids a scan for schema inference.
"""
