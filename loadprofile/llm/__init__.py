"""Operators that prepare text for language-model training, each a Spark job over whole tables.

They clean and filter documents (``quality``, ``lines``, ``near_duplicates``, ``repeats``, ``leakage``, ``hosts``),
tokenize and store them (``tokens``, ``token_files``), deal them out (``shards``) and recover chat turns
(``transcripts``).  Every module takes DataFrames and returns DataFrames; its last functions, which take a session
and a folder of tables, are the named jobs.
"""
