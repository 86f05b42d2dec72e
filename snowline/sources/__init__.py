"""Readers for the input tables and their underlying raw file formats."""
