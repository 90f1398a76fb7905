"""Operators that prepare text for training language models. Nothing else in the library depends on them.

Filtering: ``quality``, ``language``, ``urls`` and ``secrets``. Duplicate and change detection: ``simhash`` and
``merkle``. Tokenization: ``bpe``, ``packing`` and ``token_files``. Web archives: ``archives``. ``queries`` applies each
operator to a folder of tables.

Documents are rows with a ``doc_id`` and a ``text``; pages are rows with a ``page_id``, a ``url`` and ``html``. An
operator reads only its documented columns, so extra columns cannot cause name collisions.
"""
