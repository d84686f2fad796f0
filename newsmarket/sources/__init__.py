"""Readers and writers: link lists, stored pages, drops, requests and files."""
