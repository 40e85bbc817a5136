"""Models trained on labelled titles and the price archive. Each job also writes its evaluation metrics."""
