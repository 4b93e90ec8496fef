"""Preparation of text corpora for model training: cleaning, de-duplication, decontamination, tokens.

Every operator takes a DataFrame and returns one, and works on whole texts. The
modules are independent of the rest of the library, which does not use them:

- ``quality``: length, symbol, stop-word and line rules in one projection.
- ``similarity``: near-duplicate join on word n-grams.
- ``copies``: exact copies, found by length, beginning and full hash.
- ``repeats``: passages repeated across documents, removed to the byte.
- ``leaks``: benchmark passages found in documents.
- ``licenses``: license notices in documents.
- ``identifiers``: personal data, from fixed formats and learned contexts.
- ``merges`` and ``token_counts``: byte-pair encoding, decoding and counting.
- ``urls``: allow and block lists of hosts and path prefixes.
- ``pages``: the main text of web pages, without what their site repeats.
- ``conversations``: cheapest repair of faulty conversations.
- ``negatives``: hard negatives for training embeddings.
- ``corpus``: each operator applied to a folder of corpus tables.
"""
