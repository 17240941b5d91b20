"""Fitting, scoring and evaluation of the tabular and recurrent classifiers."""
