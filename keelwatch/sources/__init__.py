"""Readers for the fleet's tables, log archives and workbooks."""
