"""Operators that turn crawled text into training data: personal data, quality and toxicity
scoring, secret scanning, near-duplicate and repeated-passage removal, vector search, web archives,
tokenisation and sequence packing. Nothing else in the library imports this package.
"""
