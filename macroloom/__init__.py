"""Monthly and daily panels of economic series for many economies at once, on Spark."""

__version__ = "0.1.0"
