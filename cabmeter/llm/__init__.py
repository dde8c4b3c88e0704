"""Preparation of text corpora for language-model training: filters, joins, scores and mixes of documents."""
