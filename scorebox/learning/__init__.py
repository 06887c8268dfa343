"""Prediction and clustering models trained on warehouse data.

Each prediction model has two functions. ``train_*`` fits on the seasons before a cutoff and saves the model
to a new directory; the matching prediction function loads it and scores the later, held-out seasons.
"""
