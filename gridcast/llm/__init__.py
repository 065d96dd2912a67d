"""Preparation of text corpora for language-model training: filtering, deduplication,
extraction, tokenisation and packing of documents, pages, vectors and transcripts."""
