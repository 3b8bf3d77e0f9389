"""Click, conversion and rating prediction on Spark: features, user histories, training and scoring."""

from clickloom.features import Category, CategoryList, Dense
from clickloom.model import Model, Task

__all__ = ["Category", "CategoryList", "Dense", "Model", "Task"]
