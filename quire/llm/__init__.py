"""Preparing text for training language models, as Spark jobs.

Each module holds one operator over a table of documents, conversations or
vectors: packing, token files, token counts, chat formatting, duplicates,
byte-level BPE, language and toxicity scores.  ``queries`` applies each of
them to the tables of a folder.
"""
