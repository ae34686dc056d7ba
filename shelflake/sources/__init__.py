"""Readers and writers for file storage, catalog tables and the serving database."""
