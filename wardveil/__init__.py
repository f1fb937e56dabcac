"""Mask, purge, load, restore and report on a hospital's clinical, lab and ERP data with Spark."""

__version__ = "0.1.0"
