"""DataFrame-to-DataFrame operators: weights, vectors, profiles, blocked cosine top-k, the vector index."""
