"""Preparation of language-model training data: document filters, near-duplicate
search, source mixing, tokenising, web archives, chat formatting and document
fingerprints, as Spark jobs over tables of documents, pages, vectors and
conversations."""
