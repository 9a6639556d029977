"""A star-schema warehouse for game reviews, with its reports and analyses, on Apache Spark."""

__version__ = "0.2.0"
