"""Test configuration: the shared fixtures."""

from sparkfixtures import data_root, odd, scratch_dir, sf001, sf0001, spark

__all__ = ["data_root", "odd", "scratch_dir", "sf001", "sf0001", "spark"]
