"""Preparing text corpora for language-model training: cleaning, deduplication,
decontamination, tokenization and search over documents, pages and vectors.

Nothing else in the library imports this subpackage."""
