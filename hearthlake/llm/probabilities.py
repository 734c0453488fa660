"""Convert classifier scores to probabilities."""

import numpy as np


def posteriors(log_scores: np.ndarray) -> np.ndarray:
    """Apply softmax to each row of log scores, returning probabilities that sum to one."""
    exp_scores = np.exp(log_scores - log_scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2
