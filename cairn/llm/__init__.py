"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface; ``cairn.llm.jobs`` runs
them over a folder of tables.
"""
