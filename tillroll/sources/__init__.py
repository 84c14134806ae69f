"""Declared schemas, checked table readers, workbook ingestion and the committed-stage store."""
