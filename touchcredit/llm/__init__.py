"""Preparing text for language-model training: filtering, cleaning, deduplicating and tokenizing documents.

Each module holds one operator with a general interface over DataFrames;
``queries`` applies them to whole tables of a source folder.
"""
