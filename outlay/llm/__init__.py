"""Prepare a text corpus for language-model training: score, deduplicate, mix, shard and encode.

Operators read only the columns they name, so extra input columns never cause name collisions.
Nothing else in the library depends on this package.
"""
