"""Streaming jobs that incrementally update tables from incoming scrape, price request and upload files."""
