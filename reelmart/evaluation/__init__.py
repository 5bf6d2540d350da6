"""Evaluation of the current recommender: error against expected and subsequent ratings, and catalogue exposure."""
