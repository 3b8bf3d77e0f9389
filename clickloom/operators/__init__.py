"""Dataset-agnostic DataFrame transformations, composed by ``clickloom.plans``."""
