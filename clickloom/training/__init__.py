"""Distributed training: synchronous minibatch steps, exact full-gradient steps, and convex linear fits."""

from clickloom.training.data import TrainingSet, stage
from clickloom.training.settings import DEEP_ONLY, Settings

__all__ = ["DEEP_ONLY", "Settings", "TrainingSet", "stage"]
