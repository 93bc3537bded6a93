"""Prepare a text corpus for training language models: filter, deduplicate, tokenize, pack and archive it.

Each operator has its own module, and ``queries`` applies them to the tables in a source folder.
"""
