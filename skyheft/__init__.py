"""Flight trajectory analytics and take-off weight estimation on Spark."""

__version__ = "0.2.0"
