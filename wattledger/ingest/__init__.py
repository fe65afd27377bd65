"""Ingestion jobs for raw CSV files: loads, audits and the end-to-end monthly pipeline."""

# Table where every load writes its rejected records, with file, position and rejection reason.
QUARANTINE = "quarantine"

# Header columns required to join usage files to score files.
USAGE_COLUMNS = ("Date", "Model")
SCORE_COLUMNS = ("model",)
