"""Preparation of text corpora for training language models.

Each module holds one operator that takes a DataFrame of texts, pages or
conversations; ``queries`` applies them to the tables of a folder.
"""
