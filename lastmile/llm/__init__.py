"""Preparation of text corpora for training language models.

Each module holds one operation on a documents table: language and quality
scoring, text extraction, de-duplication, decontamination, sharding, packing and
preference formatting. `jobs` applies them to tables in a folder.
"""
