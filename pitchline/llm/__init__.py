"""Preparing text corpora for training language models: quality, duplicates, benchmark leaks,
licences, token counts, packing, sharding and web archives, as Spark jobs."""
