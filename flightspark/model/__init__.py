"""The arrival-delay model: features, training, evaluation and the registry."""
