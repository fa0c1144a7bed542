"""The fraud model: feature vectors, the random forest, and hyperparameter tuning by cross-validation."""
