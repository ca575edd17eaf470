"""Readers and writers: raw catalogue extracts, tab-separated text, document collections, JDBC."""
