"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface on DataFrames and a thin query over
the tables ``documents``, ``labels`` and ``benchmark`` under a root folder. Work on texts runs
in Spark tasks over Arrow batches, vectorised with numpy over the UTF-8 bytes of many
documents at once; everything that relates documents to each other is a Spark join or
aggregation.
"""
