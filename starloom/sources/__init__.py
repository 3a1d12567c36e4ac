"""Readers for source files and landed records, and typed staging."""
