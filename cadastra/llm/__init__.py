"""Operators for preparing text corpora to train language models.

Scoring, packing, quality classification, near-duplicate and repeated-passage
removal, benchmark decontamination, secret scans, token counts, vector search
and archive fixity audits.  Operators take DataFrames; ``jobs`` holds the
functions of ``(spark, root)`` that apply them to the corpus tables.
"""
