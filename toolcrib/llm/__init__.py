"""Preparation of text corpora for training language models: filters, deduplication,
extraction, tokenization and sharding as Spark jobs over documents and web pages."""
