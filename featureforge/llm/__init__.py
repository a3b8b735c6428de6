"""Corpus preparation for language-model training data.

Deduplication, decontamination, quality and language models, sharding, packing, token files and
web archives over a table of documents. Each module holds one operator with a general interface
(any table, any column names) and one ``run_<name>(spark, data_dir)`` job that applies it to the
document or page table of a folder.
"""
