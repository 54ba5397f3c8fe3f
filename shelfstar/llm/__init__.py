"""Preparing text corpora for language-model training.

Each module holds one operator as functions from DataFrames to a DataFrame;
``jobs`` runs them over a folder of tables.  Nothing else in the library
imports this package.
"""
