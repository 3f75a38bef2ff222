"""Text corpus jobs: vocabulary, TF-IDF, keyword extraction and search."""
