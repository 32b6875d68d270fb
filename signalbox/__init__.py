"""Signalbox: Spark jobs for a rail operator's delay refunds, log issues and routine ETL."""

__version__ = "0.1.0"
