"""Training, resampling, evaluating and explaining binary classifiers on imbalanced labels."""
