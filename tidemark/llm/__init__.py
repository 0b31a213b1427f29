"""Preparation of language-model training text: deduplication, filtering, scoring and packing.

Each module holds one operator as DataFrame functions with their own parameters;
``jobs`` applies them to the stored tables of one folder.
"""
