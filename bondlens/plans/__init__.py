"""End-to-end jobs and the named queries built on them.

Each query function takes ``(spark, base_dir)``, reads the tables it needs
from ``base_dir`` and returns a lazy DataFrame.
"""
