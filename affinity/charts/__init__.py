"""Jobs for ICU chart events: ingestion, first observation windows, descriptive series and patient reports."""
