"""Operators that prepare text corpora for language-model training.

Each module holds one operator as DataFrame code with its own parameters;
``reports`` applies them to a folder of corpus tables.
"""
