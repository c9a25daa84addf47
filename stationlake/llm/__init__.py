"""Preparing text corpora for language-model training: filtering, deduplication,
decontamination, tokenization, packing and web-archive reading and writing."""
