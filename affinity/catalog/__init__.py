"""Movie catalog jobs: loading, tag relevance, similarity, recommendations and summaries."""
