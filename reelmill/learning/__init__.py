"""Models other than the recommender: rating biases, user segmentation, and approval and genre prediction."""
