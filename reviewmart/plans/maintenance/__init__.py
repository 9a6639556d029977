"""Incremental maintenance of stored tables as new reviews and catalog changes arrive."""
