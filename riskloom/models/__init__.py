"""Learner settings, model fitting, self-training and score blending."""
