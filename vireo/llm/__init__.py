"""Corpus preparation for language-model training: cleaning, de-duplication, personal data,
mixing, tokenising, scoring and search, each as a Spark job over a table of documents."""
