"""Material demand planning on Spark: from a packed daily feed to a weekly mart and its reports."""

__version__ = "0.1.0"
