"""Operators that prepare text corpora for language-model training, on Spark DataFrames.

Each module holds one operator: language identification, duplicate and near-duplicate
removal, URL rules, license notices, packing, benchmark decontamination, personal data and
fingerprints. :mod:`vaultlens.llm.queries` applies them to the tables of a folder.
"""
