"""Classifiers that predict a word's catalogue field from its position on the label."""
