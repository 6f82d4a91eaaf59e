"""cinelake: a film-and-series data lake and its side reports, written as Spark jobs."""

__version__ = "0.1.0"
