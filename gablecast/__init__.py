"""Home-price modelling on Spark: features, trend-plus-trees models, reports and streams."""

__version__ = "0.1.0"
