"""Preparation of text corpora for language-model training: archiving,
filtering, de-duplication, scans, tokenizing and sharding of documents."""
