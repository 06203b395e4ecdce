"""Operators that prepare text corpora for training language models.

Language identification, HTML extraction, language-model scoring, quality
rules, exact and near de-duplication, benchmark decontamination, web-archive
revisits, byte-pair encoding and licence scans. Every operator takes and
returns DataFrames; ``jobs`` applies them to the tables of a corpus folder.
"""
