"""Transformations that turn a document corpus into training data for language models.

Cleaning       ``language_id``, ``secret_scan``, ``language_model``
Deduplication  ``jaccard``, ``substring_dedup``, ``vector_dedup``
Search         ``neighbours``, ``hard_negatives``
Assembly       ``mixing``, ``fill_in_middle``, ``packing``, ``tiered_packing``, ``sharding``

Documents have ``doc_id`` and ``text`` columns; vectors have ``vec_id`` and ``embedding``. IDs are integers. Steps
that only pass IDs through (``language_id``, ``language_model``, ``fill_in_middle`` and both packing steps)
also accept string IDs; the others raise a ``TypeError``.

Each row is treated as a separate document, even if its ID is null or duplicated. A step never reads columns it
does not use, regardless of their names, and its output columns overwrite existing columns of the same name.
Empty input produces empty output.

Nothing else in the library depends on this package.
"""
