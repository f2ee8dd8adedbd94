"""Lazy DataFrame -> DataFrame operators over flat tournament tables."""
