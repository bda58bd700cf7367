"""Preparation of text corpora for language-model training.

Every operator takes a DataFrame with an id and a text column and returns a
DataFrame; :mod:`thematica.llm.queries` applies them to the tables of a data
folder.
"""
