"""Company similarity: feature vectors, nearest peers, clustering and PCA projection."""
