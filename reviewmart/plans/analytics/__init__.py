"""Analyses of games, authors, developers and genres beyond the standard reports."""
