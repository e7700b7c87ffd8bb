"""Structured Streaming variants of the inspection.

The feed is read as a file stream with the declared packet schema; progress
lives in the query's checkpoint, which replaces the batch jobs' marks.
"""
