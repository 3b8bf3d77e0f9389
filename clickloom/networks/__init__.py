"""Model family implementations, evaluated on one Arrow batch at a time inside a Spark task.

Each family has a short forward function that maps looked-up inputs to named outputs and defines the
layers a saved model must contain. Trainable families also have a backward function in ``gradients``.
"""
