"""Model features, random-forest training, evaluation and distributed scoring."""
