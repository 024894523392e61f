"""Preparing a text corpus for language-model training.

Each module is one operator over a table of documents (``doc_id``, ``text``,
and what else it needs), with a general interface, and a function of
``(spark, data_dir)`` that applies it to the whole ``documents`` table.
"""
