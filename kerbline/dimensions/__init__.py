"""The SCD Type 2 driver dimension, and reports built on point-in-time joins to it."""
