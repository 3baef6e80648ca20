"""Readers and writers: text lines, ragged delimited text, whole files, columnar and database tables."""
