"""Models built on the feature store: purchase propensity, user segmentation and recommendation reranking."""
