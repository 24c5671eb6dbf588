"""Operators for preparing text corpora for language-model training.

Each module holds one operator that takes DataFrames and returns DataFrames;
``queries`` applies them to the tables of one input folder.
"""
