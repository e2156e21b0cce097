"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator: licence scans, token counts, toxicity scores,
byte-pair encoding, embedding and SimHash near-duplicates, exact duplicates,
repeated passages, sharding, sequence packing, shared openings of conversations,
divergence of sources and exact vector search.  ``queries`` applies them to
a folder of Parquet tables.
"""
