"""Readers for the published source data: feeds, code sheet, workbooks and archives."""
