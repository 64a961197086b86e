"""Preparation of text corpora for language-model training.

Each module holds one operator over plain DataFrames: language
identification, near-duplicate removal, benchmark decontamination, mixing
of sources, token files, secret and licence scans, fingerprints, sharding,
web archives, piece encoding, importance resampling and vector codes. ``jobs`` applies them to the landed tables.
"""
