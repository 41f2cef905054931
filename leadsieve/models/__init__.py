"""Classifiers to benchmark the scorecards against: preprocessing, training, model selection and explanation."""
