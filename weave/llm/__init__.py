"""Preparation of text corpora for training language models: filters, near and exact de-duplication,
tokenising, scoring, packing and vector search.

Each module holds one operator that takes DataFrames and column names; ``weave.llm.queries`` applies
them with their standard settings to the tables ``documents``, ``labels``, ``pages`` and ``embeddings``.
"""
