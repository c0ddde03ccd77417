"""Operators that prepare text corpora for training language models: mixing,
deduplication, quality rules, language identification, tokenising, chat
formatting, text extraction from web pages and sharding.

Each module holds one operator; ``jobs`` applies them to the corpus tables.
"""
