"""Feature preprocessing: profiling, pruning, encoding, imputation, splitting and scaling."""
