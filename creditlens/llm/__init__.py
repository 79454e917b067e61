"""Operators that prepare text corpora for training: filters, scans, joins, extraction and archives."""
