"""Operators for preparing training text: deduplication, quality, language, packing, scoring, formatting.

Each module holds one operator over DataFrames; ``queries`` applies them to
the tables ``documents``, ``embeddings`` and ``conversations`` of a folder.
"""
