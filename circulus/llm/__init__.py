"""Preparation of text corpora for training language models.

Each module holds one operator with a general interface and a thin
``*_job(spark, base)`` function that applies it to the tables under ``base``.
Documents are rows of ``doc_id``, ``text``, ``lang`` and ``source``.
"""
