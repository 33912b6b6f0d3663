"""Operators that prepare text corpora for language-model training.

Each module holds one operator (its general interface works on any DataFrame)
and the job that applies it to the shared tables. Nothing else in the library
imports this subpackage.
"""
