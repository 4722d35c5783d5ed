"""Readers for the input tables, the landed feed responses and live tenant databases."""
