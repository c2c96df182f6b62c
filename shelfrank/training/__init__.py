"""Model training: the interaction matrix, matrix factorization, the run registry and evaluation."""
