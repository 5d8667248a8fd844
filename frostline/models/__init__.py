"""Tree ensembles: MLlib training and tuning, persistence, scoring and Shapley values."""
