"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames and returns DataFrames; the functions of
``(spark, folder)`` beside them apply an operator to the tables of a folder
(``documents``, ``labels``, ``embeddings``) and return its full result.
``documents`` has the columns ``doc_id``, ``text``, ``lang``, ``source`` and
``n_chars``.
"""
