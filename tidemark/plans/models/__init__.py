"""Prediction, segmentation and recommendation models trained on the recorded streams."""
