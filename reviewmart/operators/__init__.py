"""Generic DataFrame transformations with no game- or review-specific logic."""
