"""payrisk: payment-transaction profiling, proxy risk labelling, feature building,
model training and scoring on Spark DataFrames, MLlib and Structured Streaming."""

__version__ = "0.1.0"
