"""Operators that prepare text corpora for language-model training.

Each module holds one operator as functions on DataFrames; ``jobs`` applies
them to the tables of an input folder, and ``corpus_pipeline.py`` at the top of
the repository chains five of them.  Nothing else in the library imports this
package.
"""
