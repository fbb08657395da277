"""Distributed training of tree models, neural networks and score calibrators."""
