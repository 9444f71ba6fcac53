"""Operators that prepare text corpora for training language models.

Each module holds one operator that works on any DataFrame with an id and a
text column; :mod:`tasador.llm.jobs` applies them to a folder of tables.
Nothing else in the library imports this subpackage.
"""
