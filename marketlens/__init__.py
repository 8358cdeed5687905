"""marketlens: market-event validation, price indicators, trading signals and a
signal ledger as PySpark DataFrame and Structured Streaming jobs."""

__version__ = "0.1.0"
