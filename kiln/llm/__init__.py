"""Operators that prepare text corpora for training language models.

Quality and toxicity classifiers, token counts, subword encoding, sequence packing and token files, web archives,
and exact, fingerprint and embedding deduplication.  Each operator takes DataFrames and returns DataFrames; the
module ``queries`` applies them to the corpus tables.
"""
