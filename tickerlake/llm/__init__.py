"""Preparing text for language-model training: scoring, deduplication, packing and archives.

Every operator takes DataFrames and returns DataFrames; ``jobs`` has one
``(spark, tables_dir)`` entry point for each.  The operators read ``documents``
(``doc_id``, ``text``), ``pages``, ``benchmark``, ``labels`` and ``conversations``.
"""
