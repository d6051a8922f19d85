"""Preparing text for language-model training, as Spark jobs.

Language identification, near-duplicate removal of texts and vectors, benchmark
decontamination, source mixing, sharding, personal-data spans, quality and
language-model scores, and token storage.  Each module holds one operator with its
own interface; :mod:`ledgerlake.llm.jobs` has the ready ``(spark, source_dir)`` jobs
over the tables ``documents``, ``embeddings``, ``benchmark`` and ``labels``.
"""
