"""Corpus preparation for language models: tokens, duplicates, quality, personal data, packing, archives.

Each module holds one operator with its own general interface.  ``queries``
applies the operators to the tables of a data folder and returns digests.
Nothing outside this package imports it.
"""
