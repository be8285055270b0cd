"""Prepare text corpora for language-model training: filtering, deduplication, scanning, mixing and packing.

Operators take a DataFrame with ``doc_id`` and ``text`` and select only the columns they need, so extra columns
never collide with internal ones. Functions that filter or rewrite documents return the input's columns.
"""
